"""The end-to-end batch pipeline: stage, detect, score, evaluate, check, export and summarize."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom import filesystem, schemas
from fraudloom.config import DEFAULTS, RiskConfig, Scoring
from fraudloom.operators import (
    evaluation,
    profiles,
    quality,
    reports,
    scoring,
    validation,
)
from fraudloom.operators.relational import empty, combine_single_rows, union_by_name
from fraudloom.plans.gold import (
    ALERTS,
    CALIBRATION,
    EVALUATION,
    SCORE_TABLE_BUILDERS,
    GOLD_TABLES,
    SCORES,
    USERS,
    GoldTables,
)
from fraudloom.plans.incremental import TABLE_NAMES, DetectorTables, Run
from fraudloom.plans.intake import RawTransactionTable
from fraudloom.plans.upserts import CaseTable, LabelTable, ProfileTable
from fraudloom.scratch import keep
from fraudloom.session import run_concurrently
from fraudloom.sources import catalog
from fraudloom.sources.exports import export_tables
from fraudloom.sources.inputs import ParquetSource, MissingColumnsError
from fraudloom.sources.keyed import KeyedTable
from fraudloom.sources.tables import (
    CommitLog,
    TableNotFoundError,
    read_table,
    replace_table,
)
from fraudloom.vocabulary import CRITICAL, FLAGS, HIGH, OVERALL

log = logging.getLogger(__name__)

EXPORT_PREFIX = "gold_"

# Maps each staging view to its source table.
STAGING_VIEWS = {
    "stage_transactions": "raw_transactions",
    "stage_user_profiles": "user_profiles",
}


class RunReport(NamedTuple):
    """A run's summary, evaluation metrics, data quality results and count of late rows skipped by the detectors."""

    summary: DataFrame
    evaluation: DataFrame
    quality: DataFrame
    unjudged: int


class Warehouse:
    """A directory of ingested transactions, detector tables, gold tables and exports, any of which may be missing."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.export_dir = filesystem.join(root, "export")
        self.detectors = DetectorTables(spark, filesystem.join(root, "silver"))
        self.gold_tables = GoldTables(spark, filesystem.join(root, "gold"))
        self._quality_path = filesystem.join(root, "quality_report")
        self._input_paths = CommitLog(spark, filesystem.join(root, "inputs"))

    def run(
        self,
        transactions_path: str,
        profiles_path: str,
        config: RiskConfig = DEFAULTS,
        full_refresh: bool = False,
    ) -> RunReport:
        """Build, check and export all tables. A failed build aborts the run; failed checks and exports only warn.

        The run is idempotent and can be retried after an interruption at any point.
        """
        tables = self.build(transactions_path, profiles_path, config, full_refresh)
        metrics = evaluation.evaluation_report(tables[EVALUATION])
        checks, _, metric_rows, late_count = run_concurrently(
            partial(self.check, tables),
            partial(self._update_export, stop_on_error=False),
            metrics.collect,
            self.deliveries().late().count,
        )
        for row in metric_rows:
            log.info(
                "%s: precision %s, recall %s, F1 %s, accuracy %s, false-positive rate %s",
                *row,
            )
        if late_count:
            log.warning(
                "%d late transactions are unjudged and score 0; a full refresh would judge them",
                late_count,
            )
        return RunReport(
            reports.run_summary(tables[SCORES], tables[USERS]),
            metrics,
            checks,
            late_count,
        )

    def update(
        self, transactions_path: str, profiles_path: str, config: RiskConfig = DEFAULTS
    ) -> DataFrame:
        """Run without the quality checks, which scan all keys, and return a one-row summary read from the export.

        Of ``total_transactions``, ``added`` were ingested by this run and ``skipped`` arrived too late for the
        detectors. ``quarantined`` counts rejected rows, which are excluded from the total.
        """
        previous_run_number = self.detectors.next_run().number - 1
        self._load(transactions_path, profiles_path, config, full_refresh=False)
        exported = self._update_export(stop_on_error=True)
        raw_table = self.deliveries()
        totals = combine_single_rows(
            exported[SCORES].agg(
                F.count("*").alias("total_transactions"),
                F.count_if(~scoring.is_evaluated()).alias("skipped"),
                F.zeroifnull(F.sum("risk_score")).alias("total_risk_score"),
            ),
            exported[ALERTS].agg(F.count("*").alias("alerts")),
            exported[USERS].agg(
                F.count_if(F.col("user_risk_tier").isin(CRITICAL, HIGH)).alias(
                    "users_at_risk"
                )
            ),
            exported[EVALUATION]
            .filter(F.col("archetype") == OVERALL)
            .select(F.col("f1_score").alias("overall_f1")),
            exported[CALIBRATION].agg(
                F.zeroifnull(F.sum("fn")).alias("calibration_fn")
            ),
            raw_table.quarantined().agg(F.count("*").alias("quarantined")),
            raw_table.valid(after=previous_run_number).agg(F.count("*").alias("added")),
        )
        total_column, *other_columns, added_column = totals.columns
        return keep(totals.select(total_column, added_column, *other_columns))

    def build(
        self,
        transactions_path: str,
        profiles_path: str,
        config: RiskConfig = DEFAULTS,
        full_refresh: bool = False,
    ) -> dict[str, DataFrame]:
        """Update the detector and gold tables, then publish all tables and return them by name.

        Only new files are validated and run through the detectors. Scoring is also incremental unless the weights or
        thresholds have changed. Changes to the detector rules are rejected unless ``full_refresh`` is set.
        """
        self._load(transactions_path, profiles_path, config, full_refresh)
        return self.publish()

    def store_gold(
        self, name: str, df: DataFrame, scoring_config: Scoring = DEFAULTS.scoring
    ) -> DataFrame:
        """Overwrite a gold table and read it back."""
        return self.gold_tables.store(name, df, scoring_config)

    def gold(self, name: str) -> DataFrame:
        """Read one of the ``GOLD_TABLES``."""
        return self.gold_tables.table(name).read()

    def is_empty(self) -> bool:
        """Return whether the warehouse has no detector or gold tables."""
        return not self.gold_tables.names() and not self.detectors.last_run().number

    def deliveries(self, run: Run | None = None) -> RawTransactionTable:
        """Return the raw transaction table as of ``run``, which defaults to the last completed run."""
        return RawTransactionTable(
            self.spark,
            filesystem.join(self.root, "deliveries"),
            run or self.detectors.last_run(),
        )

    def raw_transactions(self) -> ParquetSource:
        """Return the transaction source used by the last run."""
        if not (path := self._input_paths.latest().get("raw_transactions")):
            raise TableNotFoundError(f"no run has recorded its inputs in {self.root}")
        return ParquetSource(self.spark, path, schemas.RAW_TRANSACTIONS)

    def tables(self) -> dict[str, DataFrame]:
        """Return the stored tables, plus staging views for the recorded inputs that are still readable."""
        return (
            _build_staging_views(self._read_inputs(self._input_paths.latest()))
            | self._stored_tables()
        )

    def records(self) -> dict[str, DataFrame]:
        """Return the tables in ``catalog.RECORD_NAMES`` that exist. Keyed tables are resolved to their current rows."""
        case_table = CaseTable(self.spark, self.root)
        label_table = LabelTable(self.spark, self.root)
        keyed_tables = {
            "triage_cases": case_table.cases,
            "rejected_decisions": case_table.rejected,
            "transaction_labels": label_table.labels,
            "unmatched_reports": label_table.unmatched,
            "spending_profiles": ProfileTable(self.spark, self.root).profiles,
        }
        stored_tables = {
            name: KeyedTable.at(self.spark, table.path)
            for name, table in keyed_tables.items()
        }
        records = {name: table.read() for name, table in stored_tables.items() if table}
        if self._input_paths.latest():
            records["quarantined_deliveries"] = self.deliveries().quarantined()
        if filesystem.is_complete(self.spark, self._quality_path):
            records["quality_report"] = read_table(self.spark, self._quality_path)
        return records

    def completed_tables(
        self, transactions_path: str, profiles_path: str
    ) -> dict[str, DataFrame]:
        """Return ``tables``, with missing tables derived as views over the scores. Stored tables are not modified.

        The paths are fallbacks for inputs that no run has recorded. Derived detector tables only have the columns
        retained in the scores. Missing scores are computed from the detector tables, falling back to the raw input.
        Tables that cannot be derived are omitted.
        """
        fallback_paths = {
            "raw_transactions": transactions_path,
            "user_profiles": profiles_path,
        }
        inputs = self._read_inputs(fallback_paths | self._input_paths.latest())
        scoring_config = self.gold_tables.settings()
        tables = _build_staging_views(inputs) | self._stored_tables()
        if SCORES in tables:
            scores = tables[SCORES]
        elif self.detectors.last_run().number:
            scores = self._scores_after(0, scoring_config)
        elif "raw_transactions" in inputs:
            valid_transactions = validation.valid_transactions(
                inputs["raw_transactions"]
            )
            scores = keep(
                scoring.risk_scores(
                    valid_transactions, RiskConfig(scoring=scoring_config)
                )
            )
        else:
            return tables
        derived = {SCORES: scores} | {
            name: builder(scores) for name, builder in SCORE_TABLE_BUILDERS.items()
        }
        derived |= {
            name: scoring.extract_detector_findings(scores, archetype)
            for archetype, name in TABLE_NAMES.items()
        }
        if "user_profiles" in inputs:
            derived[USERS] = profiles.user_risk_profiles(
                scores, inputs["user_profiles"], scoring_config
            )
        return derived | tables

    def publish(self) -> dict[str, DataFrame]:
        """Register ``tables`` as SQL views in this session. A missing table only fails queries that reference it."""
        return catalog.replace_published_views(self.spark, self.tables())

    def check(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Run all data quality checks, write the report and log a warning for each failed check."""
        report = replace_table(
            quality.quality_report(self._checked(tables)), self._quality_path
        )
        for table, column, check_name, failure_count, _ in report.filter(
            ~F.col("passed")
        ).collect():
            log.warning(
                "check %s failed on %s.%s: %d failures",
                check_name,
                table,
                column,
                failure_count,
            )
        return report

    def trace_failures(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return the keys of the rows that fail ``check``, without writing anything."""
        return quality.quality_failures(self._checked(tables))

    def export(
        self,
        export_dir: str,
        stop_on_error: bool = True,
        tables: Mapping[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Export the stored or supplied gold tables in full and return each export's row and column counts."""
        load_table = (
            self.gold_tables.table if tables is None else partial(self._among, tables)
        )
        summary = empty(
            self.spark, "table_name string, row_count bigint, column_count int"
        )
        for name, df in export_tables(
            load_table, GOLD_TABLES, export_dir, EXPORT_PREFIX, stop_on_error
        ).items():
            summary = summary.union(
                df.agg(F.lit(name), F.count("*"), F.lit(len(df.columns)))
            )
        return summary

    def _load(
        self,
        transactions_path: str,
        profiles_path: str,
        config: RiskConfig,
        full_refresh: bool,
    ) -> None:
        transaction_source = ParquetSource(
            self.spark,
            filesystem.qualify_path(self.spark, transactions_path),
            schemas.RAW_TRANSACTIONS,
        )
        profile_source = ParquetSource(
            self.spark,
            filesystem.qualify_path(self.spark, profiles_path),
            schemas.USER_PROFILES,
        )
        user_profiles = profile_source.read()
        gold = self.gold_tables
        run = self.detectors.next_run(full_refresh)
        self.detectors.check_rules(run, config)
        if run.number == 1:
            gold.detach()
        if (
            new_transactions := self.deliveries(run).take_in(transaction_source)
        ) is not None:
            self.detectors.load(new_transactions, config, full_refresh=full_refresh)
        if (
            paths := {
                "raw_transactions": transaction_source.path,
                "user_profiles": profile_source.path,
            }
        ) != self._input_paths.latest():
            self._input_paths.append(paths)
        last_detector_run = self.detectors.last_run().number
        if (last_scored_run := gold.last_run()) and gold.settings() == config.scoring:
            gold.extend(
                self._scores_after(last_scored_run, config.scoring),
                user_profiles,
                last_detector_run,
            )
        else:
            gold.rebuild(
                self._scores_after(0, config.scoring),
                user_profiles,
                config.scoring,
                last_detector_run,
            )

    def _scores_after(self, run_number: int, scoring_config: Scoring) -> DataFrame:
        """Score the transactions ingested after ``run_number``. Partitions from other runs are pruned."""
        findings = self.detectors.read_findings().filter(
            F.col("run_number") > run_number
        )
        signals = union_by_name(
            [findings, self.deliveries().late(after=run_number)]
        ).fillna(False, subset=list(FLAGS))
        return scoring.score_signals(signals, scoring_config)

    def _update_export(self, stop_on_error: bool) -> dict[str, DataFrame]:
        export_args = (
            self.gold_tables.table,
            GOLD_TABLES,
            self.export_dir,
            EXPORT_PREFIX,
            stop_on_error,
        )
        exported = export_tables(*export_args, only_new=True)
        return {name.removeprefix(EXPORT_PREFIX): df for name, df in exported.items()}

    def _stored_tables(self) -> dict[str, DataFrame]:
        if self.detectors.last_run().number:
            silver = {
                TABLE_NAMES[archetype]: table
                for archetype, table in self.detectors.read().items()
            }
        else:
            # A standalone detector run writes its table directly under the warehouse root.
            paths = {
                name: filesystem.join(self.root, name) for name in TABLE_NAMES.values()
            }
            stored_names = [
                name
                for name, path in paths.items()
                if filesystem.is_complete(self.spark, path)
            ]
            silver = {
                name: read_table(self.spark, paths[name]) for name in stored_names
            }
        return silver | {name: self.gold(name) for name in self.gold_tables.names()}

    def _read_inputs(self, paths: Mapping[str, str]) -> dict[str, DataFrame]:
        inputs = {}
        for table, path in paths.items():
            try:
                inputs[table] = ParquetSource(
                    self.spark, path, schemas.INPUT_TABLES[table]
                ).read()
            except (AnalysisException, MissingColumnsError) as error:
                log.warning(
                    "%s cannot be read, so its staging view is absent: %s", path, error
                )
        return inputs

    def _checked(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        return {
            name: self._among(tables, name) for name in quality.WAREHOUSE_EXPECTATIONS
        }

    def _among(self, tables: Mapping[str, DataFrame], name: str) -> DataFrame:
        if name not in tables:
            raise TableNotFoundError(
                f"{self.root} holds no table {name}, nor all that it is derived from"
            )
        return tables[name]


def _build_staging_views(inputs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    views = {
        view: inputs[table] for view, table in STAGING_VIEWS.items() if table in inputs
    }
    if "stage_transactions" in views:
        views["stage_transactions"] = validation.stage_transactions(
            views["stage_transactions"]
        )
    return views
