"""Ingest each raw file once, storing valid transactions and quarantining the other rows with a reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom import filesystem, schemas
from fraudloom.functions.clock import timestamp_ntz_literal
from fraudloom.operators.joins import join_lookup, semi_join, anti_join
from fraudloom.operators.sieve import bloom_semi_join
from fraudloom.operators.validation import REPEAT, deliveries, with_quarantine_reason
from fraudloom.plans.incremental import FIRST_RUN, Run
from fraudloom.scratch import keep
from fraudloom.sources.inputs import FILE_VERSION_COLUMNS, LINEAGE_SCHEMA, ParquetSource
from fraudloom.sources.tables import BATCH_COLUMN, BatchTable

# A late transaction is valid but arrived after newer transactions had already been evaluated.
ON_TIME = "on time"
LATE = "late"
QUARANTINED = "quarantined"


class RawTransactionTable:
    """All raw rows ingested up to and including ``run``, each with its ``status``.

    Each run appends one batch and never modifies earlier ones. Every row records its source file and row position, and
    quarantined rows have a ``reason``.
    """

    def __init__(self, spark: SparkSession, root: str, run: Run = FIRST_RUN) -> None:
        self._run = run
        self._rows = BatchTable(spark, filesystem.join(root, run.copy, "rows"))
        self._files = BatchTable(spark, filesystem.join(root, run.copy, "files"))

    def take_in(self, source: ParquetSource) -> DataFrame | None:
        """Ingest rows that arrived since the previous run and return the on-time ones, or None if no file changed.

        A touched or rewritten file is read again, but rows already ingested from the same position in it are skipped.
        """
        previous_runs = range(1, self._run.number)
        files = source.files().withColumn("is_known", F.lit(False))
        write_batch = BatchTable.append if previous_runs else BatchTable.replace
        if previous_runs:
            known_files = self._files.read(previous_runs)
            known_paths = known_files.select(
                "path", F.lit(True).alias("is_known")
            ).distinct()
            files = (
                source.files()
                .join(known_files, list(FILE_VERSION_COLUMNS), "left_anti")
                .join(known_paths, "path", "left")
            )
        is_known_by_path = dict(
            write_batch(self._files, files, self._run.number)
            .select("path", "is_known")
            .collect()
        )
        if previous_runs and not is_known_by_path:
            return None
        incoming = deliveries(
            source.read_files(list(is_known_by_path), with_origin=True)
        )
        if any(is_known_by_path.values()):
            already_ingested = semi_join(
                self._rows.read(previous_runs).select(*incoming.columns),
                incoming.select("source_file").distinct(),
            )
            incoming = keep(anti_join(incoming, already_ingested))
        batch = with_quarantine_reason(incoming, list(LINEAGE_SCHEMA))
        if previous_runs:
            existing_ids = (
                self._rows.read(previous_runs)
                .filter(F.col("status") != QUARANTINED)
                .select("transaction_id")
            )
            duplicates = keep(
                bloom_semi_join(
                    existing_ids, incoming.select("transaction_id")
                ).withColumn("repeat", F.lit(REPEAT))
            )
            joined = join_lookup(
                batch, duplicates, "transaction_id", list(LINEAGE_SCHEMA), "left"
            )
            batch = joined.withColumn("reason", F.coalesce("reason", "repeat")).drop(
                "repeat"
            )
        is_late = (
            F.col("transaction_timestamp") <= timestamp_ntz_literal(self._run.mark)
            if self._run.mark
            else F.lit(False)
        )
        status = (
            F.when(F.col("reason").isNotNull(), QUARANTINED)
            .when(is_late, LATE)
            .otherwise(ON_TIME)
        )
        return _filter_by_status(
            write_batch(
                self._rows, batch.withColumn("status", status), self._run.number
            ),
            ON_TIME,
        )

    def valid(self, after: int = 0) -> DataFrame:
        """Return the on-time and late transactions ingested after run number ``after``."""
        return _filter_by_status(
            self._read().filter(F.col(BATCH_COLUMN) > after), ON_TIME, LATE
        )

    def late(self, after: int = 0) -> DataFrame:
        """Return the ``valid`` transactions that arrived late and were not evaluated by any run."""
        return _filter_by_status(self._read().filter(F.col(BATCH_COLUMN) > after), LATE)

    def quarantined(self) -> DataFrame:
        return (
            self._read()
            .filter(F.col("status") == QUARANTINED)
            .drop("status", BATCH_COLUMN)
        )

    def _read(self) -> DataFrame:
        return self._rows.read(range(1, self._run.number + 1))


def _filter_by_status(df: DataFrame, *statuses: str) -> DataFrame:
    return df.filter(F.col("status").isin(*statuses)).select(
        *schemas.TRANSACTION_COLUMNS, "ingested_at"
    )
