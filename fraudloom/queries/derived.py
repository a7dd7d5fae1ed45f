"""Base DataFrames shared by most queries, derived lazily from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fraudloom.config import DEFAULTS, RiskConfig
from fraudloom.operators import profiles, scoring, triage, validation
from fraudloom.schemas import DATE
from fraudloom.sources.inputs import read_input


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid transactions."""
    return validation.valid_transactions(
        read_input(spark, data_dir, "raw_transactions")
    )


def valid_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid transactions with a date column, sorted within partitions so date filters can skip Parquet pages."""
    return validation.with_date(valid(spark, data_dir)).sortWithinPartitions(DATE)


def scores(
    spark: SparkSession, data_dir: str, config: RiskConfig = DEFAULTS
) -> DataFrame:
    """Compute risk scores for the valid transactions."""
    return scoring.risk_scores(valid(spark, data_dir), config)


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts with their fraud attribution."""
    return scoring.fraud_attribution(scores(spark, data_dir))


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user risk profiles."""
    return profiles.user_risk_profiles(
        scores(spark, data_dir), read_input(spark, data_dir, "user_profiles")
    )


def cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest decision for each reviewed transaction."""
    return triage.get_latest_decisions(read_input(spark, data_dir, "triage_decisions"))
