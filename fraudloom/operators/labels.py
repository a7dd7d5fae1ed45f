"""External labels derived from cardholder fraud reports."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom import schemas
from fraudloom.functions.clock import (
    MICROS_PER_HOUR,
    micros_between,
    timedelta_to_micros,
)
from fraudloom.operators.joins import join_lookup
from fraudloom.operators.skew import get_first_per_key

# How long after a transaction a cardholder can dispute it.
REPORTING_PERIOD = timedelta(days=60)

# Conflicting reports on a transaction are resolved by sorting on these columns descending and keeping the first.
REPORT_ORDER = ("reported_at", "report_id")


def filter_decided_reports(reports: DataFrame) -> DataFrame:
    """Return upheld and rejected reports, excluding pending ones."""
    return reports.filter(F.col("is_fraud").isNotNull())


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest decided report for each transaction ID."""
    return get_first_per_key(
        filter_decided_reports(reports),
        ["transaction_id"],
        [F.desc(name) for name in REPORT_ORDER],
    )


def match_reports(
    reports: DataFrame, transactions: DataFrame, period: timedelta = REPORTING_PERIOD
) -> DataFrame:
    """Join reports to their transactions, keep those filed within ``period`` afterwards, and add the reporting delay.

    Both inputs must be deduplicated.
    """
    joined = join_lookup(
        reports,
        transactions.select(*schemas.BASE_COLUMNS),
        "transaction_id",
        ["report_id"],
        "inner",
    )
    delay_micros = micros_between(F.col("transaction_timestamp"), F.col("reported_at"))
    return joined.filter(delay_micros.between(0, timedelta_to_micros(period))).select(
        "report_id",
        *schemas.BASE_COLUMNS,
        "reported_at",
        F.col("is_fraud").alias("reported_fraud"),
        (delay_micros / MICROS_PER_HOUR).alias("delay_hours"),
    )
