"""Metrics and rankings for the fraud dashboard."""

from pyspark.sql import DataFrame, SparkSession

from fraudloom import schemas
from fraudloom.operators import distributions, profiles, reports, sketches
from fraudloom.queries import derived
from fraudloom.scratch import keep
from fraudloom.sources.inputs import read_input
from fraudloom.vocabulary import ALL, FLAGS

# Score table columns required to compute user risk profiles and velocity bursts.
_PROFILE_INPUT_COLUMNS = (
    "user_id",
    "transaction_timestamp",
    "amount",
    "city",
    *FLAGS,
    *schemas.PREDICTION_COLUMNS,
)


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction volume, total and severe alert counts, and the mean alert score."""
    return reports.overview_kpis(derived.scores(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary metrics of a warehouse run without building the warehouse."""
    scores = keep(derived.scores(spark, data_dir).select(*_PROFILE_INPUT_COLUMNS))
    risk_profiles = profiles.user_risk_profiles(
        scores, read_input(spark, data_dir, "user_profiles")
    )
    return reports.run_summary(scores, risk_profiles)


def alerts_by_archetype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by archetype."""
    return reports.alerts_by_archetype(derived.alerts(spark, data_dir))


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by risk tier."""
    return reports.tier_distribution(derived.alerts(spark, data_dir))


def monthly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by month and archetype."""
    return reports.monthly_timeline(derived.alerts(spark, data_dir))


def accuracy_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true positive, false positive and unlabeled alerts."""
    return reports.accuracy_breakdown(derived.alerts(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the cities with the most alerts."""
    return reports.top_cities(derived.alerts(spark, data_dir), limit)


def merchant_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize flagged transactions and affected users by merchant."""
    return reports.merchant_risk(derived.scores(spark, data_dir))


def travel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, speed and distance statistics for travel alerts."""
    return reports.travel_stats(derived.alerts(spark, data_dir))


def top_travel(spark: SparkSession, data_dir: str, limit: int = 500) -> DataFrame:
    """Return the travel alerts with the highest implied speeds."""
    return reports.top_travel(derived.alerts(spark, data_dir), limit)


def travel_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return map points for all travel alerts."""
    return reports.travel_hotspots(derived.alerts(spark, data_dir))


def velocity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, burst size and amount statistics for velocity alerts."""
    return reports.velocity_stats(derived.alerts(spark, data_dir))


def velocity_bursts(spark: SparkSession, data_dir: str, limit: int = 200) -> DataFrame:
    """Return the largest bursts of velocity alerts."""
    return reports.velocity_bursts(derived.alerts(spark, data_dir), limit)


def drift_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count and z-score statistics for drift alerts."""
    return reports.drift_stats(derived.alerts(spark, data_dir))


def top_drift(spark: SparkSession, data_dir: str, limit: int = 500) -> DataFrame:
    """Return the drift alerts with the highest z-scores."""
    return reports.top_drift(derived.alerts(spark, data_dir), limit)


def user_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by risk tier."""
    return reports.user_tier_counts(derived.users(spark, data_dir))


def top_users(
    spark: SparkSession, data_dir: str, tier: str = ALL, limit: int = 500
) -> DataFrame:
    """Return the highest-risk users, optionally filtered to one tier."""
    return reports.top_users(derived.users(spark, data_dir), tier, limit)


def flag_totals(
    spark: SparkSession, data_dir: str, tier: str = ALL, limit: int = 500
) -> DataFrame:
    """Count flags by type for the highest-risk users."""
    return reports.flag_totals(derived.users(spark, data_dir), tier, limit)


def alert_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of travel speed, burst size, drift z-score and mean score per user."""
    scores = keep(
        derived.scores(spark, data_dir).select(
            *_PROFILE_INPUT_COLUMNS, *schemas.KEY_EVIDENCE_COLUMNS
        )
    )
    risk_profiles = profiles.user_risk_profiles(
        scores, read_input(spark, data_dir, "user_profiles")
    )
    return reports.alert_histograms(scores.filter("detected_fraud"), risk_profiles)


def histogram(
    spark: SparkSession,
    data_dir: str,
    column: str = "amount",
    digits: int = 2,
    bins: int = 50,
) -> DataFrame:
    """Compute a histogram of a numeric alert column."""
    return distributions.compute_histograms(
        distributions.to_histogram_input(
            derived.alerts(spark, data_dir), column, digits, bins
        )
    )


def approx_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of amount, speed and z-score by merchant category."""
    return sketches.approx_signal_quantiles(derived.scores(spark, data_dir))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active and alerted users per day, per month and overall."""
    return sketches.approx_distinct_users(derived.scores(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which users, merchants and cities generate the most alerts."""
    return sketches.approx_heavy_hitters(derived.alerts(spark, data_dir))
