"""Queries for the fraud detectors, their underlying features and additional per-transaction signals."""

from pyspark.sql import DataFrame, SparkSession

from fraudloom import filesystem, schemas
from fraudloom.config import DEFAULTS, RiskConfig
from fraudloom.operators import (
    clipping,
    detectors,
    diagnostics,
    monitoring,
    profiles,
    trusted_travel,
)
from fraudloom.operators.history import with_history
from fraudloom.plans.incremental import TABLE_NAMES
from fraudloom.queries import derived
from fraudloom.scratch import keep, resolve_output_dir
from fraudloom.sources import catalog
from fraudloom.sources.inputs import read_input
from fraudloom.vocabulary import DRIFT, TRAVEL, VELOCITY, Archetype

_EVENT_COLUMNS = ("transaction_id", "user_id", "transaction_timestamp")


def detect_impossible_travel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RiskConfig = DEFAULTS,
) -> DataFrame:
    """Materialize the implied speed between each user's consecutive transactions, flagging impossible travel."""
    signals = detectors.detect_impossible_travel(
        derived.valid(spark, data_dir), config.travel
    )
    return _materialize_detector_table(signals, TRAVEL, output_dir)


def detect_velocity_spikes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RiskConfig = DEFAULTS,
) -> DataFrame:
    """Materialize trailing-window metrics for each transaction, flagging likely card testing."""
    signals = detectors.detect_velocity_spikes(
        derived.valid(spark, data_dir), config.velocity
    )
    return _materialize_detector_table(signals, VELOCITY, output_dir)


def detect_behavioral_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RiskConfig = DEFAULTS,
) -> DataFrame:
    """Materialize each amount's z-score against the user's recent spending, flagging outliers."""
    signals = detectors.detect_behavioral_drift(
        derived.valid(spark, data_dir), config.drift
    )
    return _materialize_detector_table(signals, DRIFT, output_dir)


def previous_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the ID, timestamp and location of the user's previous transaction."""
    return with_history(derived.valid(spark, data_dir), previous=True).select(
        *_EVENT_COLUMNS, *schemas.LAG_COLUMNS
    )


def haversine_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates and great-circle distance for each pair of a user's consecutive known locations."""
    legs = detectors.detect_impossible_travel(derived.valid(spark, data_dir)).dropna(
        subset="distance_miles"
    )
    return legs.select(
        "transaction_id",
        "prev_latitude",
        "prev_longitude",
        *schemas.COORDINATE_COLUMNS,
        "distance_miles"
    )


def travel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elapsed hours, distance in miles and speed in mph since the user's previous transaction."""
    return detectors.detect_impossible_travel(derived.valid(spark, data_dir)).select(
        *_EVENT_COLUMNS, *schemas.TRAVEL_METRICS
    )


def trailing_activity(
    spark: SparkSession, data_dir: str, config: RiskConfig = DEFAULTS
) -> DataFrame:
    """Return the count, sum and mean of the user's amounts over the velocity window ending at each transaction."""
    signals = detectors.detect_velocity_spikes(
        derived.valid(spark, data_dir), config.velocity
    )
    return signals.select(*_EVENT_COLUMNS, *schemas.VELOCITY_METRICS)


def rolling_baseline(
    spark: SparkSession, data_dir: str, config: RiskConfig = DEFAULTS
) -> DataFrame:
    """Return the user's spending mean, standard deviation and count in the baseline window before each transaction."""
    signals = detectors.detect_behavioral_drift(
        derived.valid(spark, data_dir), config.drift
    )
    return signals.select(*_EVENT_COLUMNS, *schemas.BASELINE_METRICS)


def adaptive_drift_threshold(
    spark: SparkSession, data_dir: str, percentile: int = 99
) -> DataFrame:
    """Evaluate spending drift against a threshold derived from the previous month's z-scores."""
    signals = detectors.detect_behavioral_drift(derived.valid(spark, data_dir))
    z_scores = keep(
        signals.select("transaction_id", "transaction_timestamp", "z_score")
    )
    return monitoring.adaptive_drift_threshold(z_scores, percentile)


def trusted_location_travel(
    spark: SparkSession, data_dir: str, config: RiskConfig = DEFAULTS
) -> DataFrame:
    """Detect impossible travel relative to each user's last unflagged location."""
    return trusted_travel.trusted_location_travel(
        derived.valid(spark, data_dir), config.travel
    )


def simultaneous_distant_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments in two cities with the same timestamp, which the travel detector cannot flag."""
    return diagnostics.simultaneous_distant_payments(derived.scores(spark, data_dir))


def position_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose coordinates do not match their city, and report whether that raised a travel alert."""
    signals = detectors.detect_impossible_travel(derived.valid(spark, data_dir))
    return diagnostics.find_position_errors(
        signals, read_input(spark, data_dir, "places")
    )


def profile_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each transaction with the user's self-reported home location and spending."""
    return profiles.profile_deviation(
        derived.valid(spark, data_dir), read_input(spark, data_dir, "user_profiles")
    )


def clipped_spending_baselines(
    spark: SparkSession, data_dir: str, max_z: float = 3.0
) -> DataFrame:
    """Compute each user's spending baseline after removing outliers."""
    return clipping.clipped_spending_baselines(derived.valid(spark, data_dir), max_z)


def _materialize_detector_table(
    signals: DataFrame, archetype: Archetype, output_dir: str | None
) -> DataFrame:
    table_name = TABLE_NAMES[archetype]
    path = filesystem.join(
        resolve_output_dir(signals.sparkSession, output_dir), table_name
    )
    return catalog.materialize(
        detectors.select_detector_columns(signals, archetype), table_name, path
    )
