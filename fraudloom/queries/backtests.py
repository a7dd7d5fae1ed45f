"""Synthetic fraud scenarios generated from user profiles, and detector backtests against them."""

from pyspark.sql import DataFrame, SparkSession

from fraudloom.config import DEFAULTS, RiskConfig
from fraudloom.operators import scenarios
from fraudloom.operators.scenarios import DEFAULT_CAMPAIGN, Campaign
from fraudloom.plans.backtest import run_backtest
from fraudloom.queries import derived
from fraudloom.scratch import resolve_output_dir
from fraudloom.sources.inputs import read_input


def inject_travel(
    spark: SparkSession,
    data_dir: str,
    share: float = 0.5,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Generate labeled pairs of payments made minutes apart in distant cities."""
    return scenarios.inject_travel(
        *_read(spark, data_dir, "user_profiles", "places", "place_pairs"),
        share,
        campaign
    )


def inject_velocity(
    spark: SparkSession,
    data_dir: str,
    share: float = 0.1,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Generate labeled bursts of low-value payments."""
    return scenarios.inject_velocity(
        *_read(spark, data_dir, "user_profiles", "places"), share, campaign
    )


def inject_drift(
    spark: SparkSession,
    data_dir: str,
    share: float = 0.6,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Generate labeled payments far above a user's self-reported spending."""
    return scenarios.inject_drift(
        read_input(spark, data_dir, "user_profiles"), share, campaign
    )


def add_scenarios(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Combine the valid transactions with all three types of injected fraud."""
    return scenarios.add_scenarios(
        derived.valid(spark, data_dir), _inject_all_scenarios(spark, data_dir, campaign)
    )


def scenario_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    config: RiskConfig = DEFAULTS,
) -> DataFrame:
    """Score real and injected transactions together, and return the injected ones with their flags."""
    injected = _inject_all_scenarios(spark, data_dir, campaign)
    return run_backtest(
        derived.valid(spark, data_dir),
        injected,
        resolve_output_dir(spark, output_dir),
        config,
    ).scenarios


def _inject_all_scenarios(
    spark: SparkSession, data_dir: str, campaign: Campaign
) -> DataFrame:
    return scenarios.inject_all(
        *_read(spark, data_dir, "user_profiles", "places", "place_pairs"), campaign
    )


def _read(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_input(spark, data_dir, table) for table in tables]
