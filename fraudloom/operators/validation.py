"""Validate and deduplicate raw records into one row per valid transaction."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom import schemas
from fraudloom.config import ALLOWED_LATENESS
from fraudloom.functions.clock import micros_between, timedelta_to_micros
from fraudloom.operators.relational import union_by_name
from fraudloom.operators.sieve import build_duplicate_filter, deduplicate
from fraudloom.operators.skew import running_totals

MISSING_USER = "missing user"
MISSING_TIME = "missing time"
REPEAT = "repeat"


def deliveries(raw_df: DataFrame) -> DataFrame:
    """Rename raw columns to the names used downstream."""
    return raw_df.withColumnRenamed("txn_timestamp", "transaction_timestamp")


def stage_transactions(raw_df: DataFrame) -> DataFrame:
    """Project raw records to the staging schema without filtering or cleaning them."""
    return deliveries(raw_df).select(*schemas.TRANSACTION_COLUMNS)


def valid_transactions(raw_df: DataFrame) -> DataFrame:
    """Drop records with a null user or timestamp, then keep the earliest ingested record per transaction id.

    Records with the same id and ingestion time are assumed to be exact duplicates. ``raw_df`` is scanned more than once.
    """
    valid_df = deliveries(raw_df).filter(
        F.col("user_id").isNotNull() & F.col("transaction_timestamp").isNotNull()
    )
    return deduplicate(valid_df, ["transaction_id"], ["ingested_at"])


def with_quarantine_reason(raw_df: DataFrame, tiebreakers: Sequence[str]) -> DataFrame:
    """Add a quarantine ``reason`` to each record, which is null if and only if it is a valid transaction.

    ``tiebreakers`` names columns that distinguish exact duplicates, so even a heavily duplicated id is spread
    across many tasks.
    """
    df = deliveries(raw_df).withColumn("reason", defect_reason())
    bloom_filter = build_duplicate_filter(df, ["transaction_id"])
    valid_indicator = {"_usable_so_far": F.col("reason").isNull().cast("int")}
    numbered_df = running_totals(
        bloom_filter.passing(df),
        "transaction_id",
        ["ingested_at", *tiebreakers],
        valid_indicator,
    )
    reason = F.coalesce("reason", F.when(F.col("_usable_so_far") > 1, REPEAT))
    return union_by_name(
        [
            numbered_df.withColumn("reason", reason).select(*df.columns),
            bloom_filter.others(df),
        ]
    )


def with_date(transactions: DataFrame) -> DataFrame:
    """Add ``schemas.DATE``, derived from the transaction timestamp."""
    return transactions.withColumn(schemas.DATE, F.to_date("transaction_timestamp"))


def defect_reason() -> Column:
    """Return the reason a record fails row-level validation, or null if it passes."""
    return F.when(F.col("user_id").isNull(), MISSING_USER).when(
        F.col("transaction_timestamp").isNull(), MISSING_TIME
    )


def is_late(
    arrival_column: str = "ingested_at", allowed_lateness: timedelta = ALLOWED_LATENESS
) -> Column:
    """Return whether a transaction arrived more than ``allowed_lateness`` after its event time."""
    return micros_between(
        F.col("transaction_timestamp"), F.col(arrival_column)
    ) > timedelta_to_micros(allowed_lateness)
