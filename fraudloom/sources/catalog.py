"""Temporary view registration and read-only ad hoc SQL."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from fraudloom.sources.tables import replace_table

# Each warehouse table also has an alias prefixed with its layer: staging, silver or gold.
LAYER_NAMES = {
    "stage_transactions": "stg_transactions",
    "stage_user_profiles": "stg_user_profiles",
    "detect_impossible_travel": "silver_impossible_travel",
    "detect_velocity_spikes": "silver_velocity_spikes",
    "detect_behavioral_drift": "silver_behavioral_drift",
    "risk_scores": "gold_risk_scores",
    "user_risk_profiles": "gold_user_risk_profiles",
    "fraud_attribution": "gold_fraud_attribution",
    "model_evaluation": "gold_model_evaluation",
    "threshold_calibration": "gold_threshold_calibration",
}

# Optional tables outside the warehouse layers: upserted tables, quarantined rows and the latest quality report.
RECORD_NAMES = (
    "triage_cases",
    "rejected_decisions",
    "transaction_labels",
    "unmatched_reports",
    "spending_profiles",
    "quarantined_deliveries",
    "quality_report",
)


class NotAQueryError(ValueError):
    """Raised when a statement is not a single read-only query."""


def publish(df: DataFrame, name: str) -> DataFrame:
    """Register the DataFrame as a temporary view under its name and any layer alias, and return the view."""
    df.createOrReplaceTempView(name)
    if name in LAYER_NAMES:
        df.createOrReplaceTempView(LAYER_NAMES[name])
    return df.sparkSession.table(name)


def replace_published_views(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Register a warehouse's tables as views, and drop the views of missing tables to prevent stale reads."""
    for name in LAYER_NAMES.keys() - tables.keys():
        spark.catalog.dropTempView(name)
        spark.catalog.dropTempView(LAYER_NAMES[name])
    for name in RECORD_NAMES - tables.keys():
        spark.catalog.dropTempView(name)
    return {name: publish(df, name) for name, df in tables.items()}


def materialize(df: DataFrame, name: str, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the DataFrame and register the stored table as a temporary view."""
    return publish(replace_table(df, path), name)


def run_read_only(spark: SparkSession, statement: str) -> DataFrame:
    """Run a query against the registered views, rejecting any other kind of statement.

    Spark's grammar only allows queries inside parentheses, so DML, DDL and configuration statements fail to parse.
    This guards against mistakes; it does not restrict which data or functions a query can use.
    """
    query = statement.strip().removesuffix(";")
    try:
        return spark.sql(f"({query}\n)")
    except ParseException as error:
        raise NotAQueryError(
            f"only a single read-only query is allowed: {error.getMessage()}"
        ) from error


def check_read_only(spark: SparkSession, statement: str) -> None:
    """Validate a statement as ``run_read_only`` does, without requiring its views to be registered yet."""
    with suppress(AnalysisException):
        run_read_only(spark, statement)
