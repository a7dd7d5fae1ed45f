"""Incrementally load the three detector tables with transactions newer than their high watermark."""

from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom import filesystem, schemas
from fraudloom.config import DEFAULTS, RiskConfig
from fraudloom.functions.clock import timestamp_ntz_literal
from fraudloom.operators.detectors import detect_all, select_detector_columns
from fraudloom.operators.history import history_since
from fraudloom.operators.relational import union_by_name
from fraudloom.operators.sieve import bloom_left_join
from fraudloom.scratch import keep
from fraudloom.sources.tables import (
    BATCH_COLUMN,
    BatchTable,
    CommitLog,
    get_inactive_copy,
    read_table,
    replace_table,
)
from fraudloom.vocabulary import DRIFT, FLAGS, TRAVEL, VELOCITY, Archetype

TABLE_NAMES = {
    TRAVEL: "detect_impossible_travel",
    VELOCITY: "detect_velocity_spikes",
    DRIFT: "detect_behavioral_drift",
}

_HISTORY_COLUMNS = (*schemas.BASE_COLUMNS, "city", *schemas.COORDINATE_COLUMNS)


class Run(NamedTuple):
    """Run ``number`` for one ``copy`` of the tables. ``mark`` is the high watermark: their latest event time."""

    copy: str
    number: int
    mark: datetime | None


FIRST_RUN = Run(get_inactive_copy(None), 1, None)


class ChangedRulesError(ValueError):
    """Raised when a run would append to results that were computed with different detector rules."""


class DetectorTables:
    """Stored results of the three detectors. The tables are projections of the same files, so no join is needed.

    A run writes one batch and the history for the next run, then commits by appending to the run log. Only committed
    runs are visible, so an interrupted run is retried under the same run number. A full refresh writes to a second
    copy, and the first stays readable until the refresh completes.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._log = CommitLog(spark, filesystem.join(root, "run_log"))

    def read(self) -> dict[Archetype, DataFrame]:
        """Return each detector's table, keyed by archetype."""
        signals = self.read_findings()
        return {
            archetype: select_detector_columns(signals, archetype)
            for archetype in TABLE_NAMES
        }

    def read_findings(self) -> DataFrame:
        """Return every stored transaction with all detector results and the ``run_number`` that wrote it."""
        run = self.last_run()
        return (
            self._signals(run)
            .read(range(1, run.number + 1))
            .withColumnRenamed(BATCH_COLUMN, "run_number")
        )

    def last_run(self) -> Run:
        """Return the last committed run with its ending watermark. The run number is 0 if there is none yet."""
        entry = self._log.latest()
        watermark = entry.get("mark")
        return Run(
            entry.get("copy", FIRST_RUN.copy),
            entry.get("number", 0),
            watermark and datetime.fromisoformat(watermark),
        )

    def next_run(self, full_refresh: bool = False) -> Run:
        """Return the run ``load`` would execute, with its starting watermark. An interrupted refresh is retried."""
        last = self.last_run()
        if last.number and (full_refresh or self._log.latest().get("refreshing")):
            return Run(get_inactive_copy(last.copy), 1, None)
        return last._replace(number=last.number + 1)

    def check_rules(self, run: Run, config: RiskConfig) -> None:
        """Reject an incremental run with changed rules, which would mix rules in a table or need unretained history."""
        stored_rules = self._log.latest().get("rules", {}) if run.number > 1 else {}
        changes = [
            f"{name} was {value}"
            for name, value in stored_rules.items()
            if value != config.rules[name]
        ]
        if changes:
            raise ChangedRulesError(
                f"in {self.root}, {', '.join(changes)}; other detector rules need a full refresh"
            )

    def load(
        self,
        transactions: DataFrame,
        config: RiskConfig = DEFAULTS,
        with_history: bool = True,
        full_refresh: bool = False,
    ) -> None:
        """Run the detectors on valid transactions newer than the watermark and append the results.

        Rows at or before the watermark are skipped until a ``full_refresh`` rebuilds the tables from scratch. If the
        input has ``schemas.DATE``, older partitions are pruned. With ``with_history``, the result matches a
        single run over all stored transactions; otherwise every user starts with no history.
        """
        run = self.next_run(full_refresh)
        self.check_rules(run, config)
        if run.copy != self.last_run().copy:
            self._log.append(self._log.latest() | {"refreshing": True})
        history = []
        if run.mark:
            if schemas.DATE in transactions.columns:
                transactions = transactions.filter(
                    F.col(schemas.DATE) >= run.mark.date()
                )
            transactions = transactions.filter(
                F.col("transaction_timestamp") > timestamp_ntz_literal(run.mark)
            )
            history = [
                read_table(self.spark, self._history_path(run.copy, run.number - 1))
            ]
        new_transactions = transactions.select(
            *schemas.TRANSACTION_COLUMNS, F.lit(True).alias("is_new")
        )
        evaluated = detect_all(
            (
                union_by_name([new_transactions, *history])
                if with_history
                else new_transactions
            ),
            config,
        )
        write_batch = BatchTable.append if run.number > 1 else BatchTable.replace
        signals = write_batch(
            self._signals(run), evaluated.filter("is_new").drop("is_new"), run.number
        )
        watermark = self._hand_over(
            union_by_name([signals.select(*_HISTORY_COLUMNS), *history]), run, config
        )
        self._log.append(
            run._asdict()
            | {"mark": watermark and watermark.isoformat(), "rules": config.rules}
        )

    def _signals(self, run: Run) -> BatchTable:
        return BatchTable(self.spark, filesystem.join(self.root, run.copy, "signals"))

    def _hand_over(
        self, history: DataFrame, run: Run, config: RiskConfig
    ) -> datetime | None:
        """Save the lookback history so the next run need not scan the tables, and return the new watermark."""
        watermark = history.agg(F.max("transaction_timestamp")).first()[0]
        if watermark:
            replace_table(
                history_since(history, watermark - config.reach),
                self._history_path(run.copy, run.number),
            )
        return watermark

    def _history_path(self, copy: str, run_number: int) -> str:
        """Return a run's history path. Two directories alternate so a run never overwrites what its retry needs."""
        return filesystem.join(
            self.root, copy, "history", ("even", "odd")[run_number % 2]
        )


def replay_loads(
    root: str,
    transactions: DataFrame,
    load_dates: Sequence[date],
    with_history: bool,
    config: RiskConfig = DEFAULTS,
) -> DetectorTables:
    """Replay an incremental load as of the start of each date, followed by a final load of all transactions.

    The tables are written to their own directory under ``root``, so a warehouse there keeps its detector tables.
    """
    tables = DetectorTables(transactions.sparkSession, filesystem.join(root, "replay"))
    snapshots = [
        transactions.filter(F.col("ingested_at") < timestamp_ntz_literal(day))
        for day in load_dates
    ]
    for index, snapshot in enumerate([*snapshots, transactions]):
        tables.load(snapshot, config, with_history, full_refresh=index == 0)
    return tables


def refresh_and_compare(
    tables: DetectorTables, transactions: DataFrame, config: RiskConfig = DEFAULTS
) -> DataFrame:
    """Run a full refresh and return the detector results with each transaction's ``refresh_effect``.

    The previous copy is retained after the refresh, so the two are compared in place using only IDs and flags. Only the
    differences are materialized and joined to the results.
    """
    flag_bitmask = sum(
        F.col(flag).cast("int") * 2**bit for bit, flag in enumerate(FLAGS)
    )
    before = tables.read_findings().select(
        "transaction_id", flag_bitmask.alias("old_flags")
    )
    tables.load(transactions, config, full_refresh=True)
    signals = tables.read_findings()
    old_flags = F.col("old_flags")
    compared = signals.select("transaction_id", flag_bitmask.alias("flags")).join(
        before, "transaction_id", "left"
    )
    effect = (
        F.when(old_flags.isNull(), "ADDED")
        .otherwise("FLAGS_CHANGED")
        .alias("refresh_effect")
    )
    differences = keep(
        compared.filter(~old_flags.eqNullSafe(F.col("flags"))).select(
            "transaction_id", effect
        )
    )
    return bloom_left_join(signals, differences, ["transaction_id"]).fillna(
        {"refresh_effect": "FLAGS_SAME"}
    )
