"""Entry points for running the warehouse, building its gold tables and querying them with SQL."""

from pyspark.sql import DataFrame, SparkSession

from fraudloom.config import DEFAULTS, RiskConfig
from fraudloom.operators import calibration, evaluation, profiles, scoring
from fraudloom.plans.gold import GOLD_TABLES
from fraudloom.plans.warehouse import Warehouse
from fraudloom.queries import derived
from fraudloom.scratch import resolve_output_dir
from fraudloom.sources import catalog
from fraudloom.sources.inputs import input_path, read_input

HIGHEST_RISK_STATEMENT = """
    SELECT * FROM risk_scores WHERE detected_fraud ORDER BY risk_score DESC, transaction_id LIMIT 100
"""

ALERTS_BY_HOME_STATEMENT = """
    SELECT users.home_country, alerts.risk_tier, count(*) AS alerts,
           count(*) FILTER (WHERE alerts.country <> users.home_country) AS alerts_abroad
    FROM fraud_attribution AS alerts JOIN user_risk_profiles AS users USING (user_id)
    GROUP BY users.home_country, alerts.risk_tier
"""


def risk_warehouse_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RiskConfig = DEFAULTS,
    full_refresh: bool = False,
) -> DataFrame:
    """Run the batch pipeline end to end and return its summary metrics."""
    return (
        _open_warehouse(spark, output_dir)
        .run(*_input_paths(data_dir), config, full_refresh)
        .summary
    )


def quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all data quality checks on the warehouse, building it only if it is empty.

    If it is partially built, missing tables are derived from the stored scores and only the report is written.
    """
    warehouse = _open_warehouse(spark, output_dir)
    return warehouse.check(_get_or_build_tables(warehouse, data_dir))


def quality_failures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the keys of the rows that fail each data quality check, building the warehouse only if it is empty."""
    warehouse = _open_warehouse(spark, output_dir)
    return warehouse.trace_failures(_get_or_build_tables(warehouse, data_dir))


def export_gold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_on_error: bool = True,
) -> DataFrame:
    """Export the gold tables, building them only if none exist, and return a summary of each exported directory.

    If the warehouse is partially built, missing tables are derived from stored scores and only the export is written.
    """
    warehouse = _open_warehouse(spark, output_dir)
    if warehouse.is_empty():
        user_profiles = read_input(spark, data_dir, "user_profiles")
        warehouse.gold_tables.rebuild(
            derived.scores(spark, data_dir), user_profiles, DEFAULTS.scoring
        )
    is_complete = set(warehouse.gold_tables.names()) == set(GOLD_TABLES)
    tables = (
        None if is_complete else warehouse.completed_tables(*_input_paths(data_dir))
    )
    return warehouse.export(warehouse.export_dir, stop_on_error, tables)


def risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RiskConfig = DEFAULTS,
) -> DataFrame:
    """Write every transaction with its flags, evidence, score, tier and prediction."""
    scores = derived.scores(spark, data_dir, config)
    return _open_warehouse(spark, output_dir).store_gold(
        "risk_scores", scores, config.scoring
    )


def fraud_attribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RiskConfig = DEFAULTS,
) -> DataFrame:
    """Write every alert with its attribution, its evidence and whether it matches the label."""
    alerts = scoring.fraud_attribution(derived.scores(spark, data_dir, config))
    return _open_warehouse(spark, output_dir).store_gold("fraud_attribution", alerts)


def user_risk_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RiskConfig = DEFAULTS,
) -> DataFrame:
    """Write each user's transaction volume, spend, flags, scores and tier."""
    user_profiles = read_input(spark, data_dir, "user_profiles")
    risk_profiles = profiles.user_risk_profiles(
        derived.scores(spark, data_dir, config), user_profiles, config.scoring
    )
    return _open_warehouse(spark, output_dir).store_gold(
        "user_risk_profiles", risk_profiles
    )


def model_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RiskConfig = DEFAULTS,
) -> DataFrame:
    """Write the detectors' confusion counts and metrics, overall and per archetype."""
    metrics = evaluation.model_evaluation(derived.scores(spark, data_dir, config))
    return _open_warehouse(spark, output_dir).store_gold("model_evaluation", metrics)


def threshold_calibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RiskConfig = DEFAULTS,
) -> DataFrame:
    """Write each detector's precision, recall and F1 over a grid of thresholds."""
    sweep = calibration.threshold_calibration(derived.scores(spark, data_dir, config))
    return _open_warehouse(spark, output_dir).store_gold("threshold_calibration", sweep)


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statement: str = ALERTS_BY_HOME_STATEMENT,
) -> DataFrame:
    """Run a read-only query against the warehouse, building it only if it is empty.

    If it is partially built, missing tables are views over the stored scores. The query can also access
    ``Warehouse.records``, such as triage cases. The default query counts alerts per home country and risk tier.
    """
    catalog.check_read_only(spark, statement)
    warehouse = _open_warehouse(spark, output_dir)
    catalog.replace_published_views(
        spark, _get_or_build_tables(warehouse, data_dir) | warehouse.records()
    )
    return catalog.run_read_only(spark, statement)


def top_risk_transactions(
    spark: SparkSession, data_dir: str, statement: str = HIGHEST_RISK_STATEMENT
) -> DataFrame:
    """Run a read-only query against the ``risk_scores`` view. The default returns the highest-scoring alerts."""
    catalog.publish(derived.scores(spark, data_dir), "risk_scores")
    return catalog.run_read_only(spark, statement)


def _open_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    return Warehouse(spark, resolve_output_dir(spark, output_dir))


def _get_or_build_tables(warehouse: Warehouse, data_dir: str) -> dict[str, DataFrame]:
    paths = _input_paths(data_dir)
    return (
        warehouse.build(*paths)
        if warehouse.is_empty()
        else warehouse.completed_tables(*paths)
    )


def _input_paths(data_dir: str) -> tuple[str, str]:
    return input_path(data_dir, "raw_transactions"), input_path(
        data_dir, "user_profiles"
    )
