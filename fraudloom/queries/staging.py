"""Ingestion, staging, validation and profiling of the raw inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom import filesystem
from fraudloom.operators import diagnostics, quality, reports, validation
from fraudloom.operators.quality import INPUT_EXPECTATIONS
from fraudloom.plans.intake import RawTransactionTable
from fraudloom.queries import derived
from fraudloom.scratch import resolve_output_dir
from fraudloom.sources import catalog, exports
from fraudloom.sources.inputs import input_path, read_input, get_input_source


def write_bronze(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw inputs to the bronze layer and return its transactions, ordered by user and time."""
    source_paths = input_path(data_dir, "raw_transactions"), input_path(
        data_dir, "user_profiles"
    )
    return exports.write_bronze(
        spark,
        *source_paths,
        filesystem.join(resolve_output_dir(spark, output_dir), "bronze")
    )


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all raw transactions as a view with the staging schema."""
    staged = validation.stage_transactions(
        read_input(spark, data_dir, "raw_transactions")
    )
    return catalog.publish(staged, "stage_transactions")


def stage_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all raw user profiles as a view with the staging schema."""
    return catalog.publish(
        read_input(spark, data_dir, "user_profiles"), "stage_user_profiles"
    )


def materialize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize ``stage_transactions`` as a table instead of a view and read it back."""
    staged = validation.stage_transactions(
        read_input(spark, data_dir, "raw_transactions")
    )
    path = filesystem.join(resolve_output_dir(spark, output_dir), "stage_transactions")
    return catalog.materialize(staged, "stage_transactions", path)


def valid_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the first valid record for each transaction and quarantine all other rows with a rejection reason."""
    raw_table = RawTransactionTable(
        spark, filesystem.join(resolve_output_dir(spark, output_dir), "validated")
    )
    return raw_table.take_in(get_input_source(spark, data_dir, "raw_transactions"))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, label distribution, fraud rate and time range of the raw transactions."""
    return reports.dataset_summary(
        validation.stage_transactions(read_input(spark, data_dir, "raw_transactions"))
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction and user IDs in the raw inputs."""
    primary_keys = {"raw_transactions": "transaction_id", "user_profiles": "user_id"}
    return quality.union_table_findings(
        {
            table: quality.find_duplicate_values(
                read_input(spark, data_dir, table), key
            )
            for table, key in primary_keys.items()
        }
    )


def conflicting_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction IDs with conflicting duplicate records, and the columns that differ."""
    return diagnostics.find_conflicting_deliveries(
        read_input(spark, data_dir, "raw_transactions")
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the transactions and fraud that real-time scoring would miss at several lateness thresholds."""
    return diagnostics.summarise_arrival_delays(derived.valid(spark, data_dir))


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fraud types and dispositions that are not among the accepted values."""
    return quality.union_table_findings(
        {
            table: quality.find_invalid_values(
                read_input(spark, data_dir, table), column, accepted_values
            )
            for table, expectations in INPUT_EXPECTATIONS.items()
            for column, accepted_values in expectations.accepted_values.items()
        }
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required input column."""
    return _check_inputs(spark, data_dir, "not_null")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate key values in each input table."""
    return _check_inputs(spark, data_dir, "unique")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid values in each input column that has a set of accepted values."""
    return _check_inputs(spark, data_dir, "accepted_values")


def _check_inputs(spark: SparkSession, data_dir: str, check_name: str) -> DataFrame:
    """Run one type of quality check on the raw inputs. Spark prunes the other checks from the query plan."""
    tables = {table: read_input(spark, data_dir, table) for table in INPUT_EXPECTATIONS}
    return quality.quality_report(tables, INPUT_EXPECTATIONS).filter(
        F.col("check_name") == check_name
    )
