"""The three fraud detectors. Each takes valid transactions and adds its feature columns and fraud flag to every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom import schemas
from fraudloom.config import DEFAULTS, DriftRule, RiskConfig, TravelRule, VelocityRule
from fraudloom.functions.clock import MICROS_PER_HOUR
from fraudloom.functions.exact import CENTS_PER_UNIT, cents_to_amount, rounded_ratio
from fraudloom.functions.geo import haversine_miles
from fraudloom.functions.risk import exceeds
from fraudloom.operators.history import WindowFrame, with_history
from fraudloom.vocabulary import DRIFT, FLAGS, TRAVEL, VELOCITY, Archetype


def detect_impossible_travel(
    transactions: DataFrame, rule: TravelRule = DEFAULTS.travel
) -> DataFrame:
    """Add distance, elapsed time and speed since the user's previous transaction, and flag speeds above the threshold.

    Only the later transaction is flagged. A missing coordinate or a zero time gap yields a null speed and no flag.
    """
    result = _apply_travel_rule(with_history(transactions, previous=True), rule)
    return result.select(*transactions.columns, *_finding_columns(TRAVEL))


def detect_velocity_spikes(
    transactions: DataFrame, rule: VelocityRule = DEFAULTS.velocity
) -> DataFrame:
    """Add the count, sum and mean over the user's trailing window, and flag counts that suggest card testing.

    The window includes the current transaction and all others with the same timestamp. Amounts do not affect the flag.
    """
    result = _apply_velocity_rule(
        with_history(transactions, [_burst_frame(rule)]), rule
    )
    return result.select(*transactions.columns, *_finding_columns(VELOCITY))


def detect_behavioral_drift(
    transactions: DataFrame, rule: DriftRule = DEFAULTS.drift
) -> DataFrame:
    """Add the amount's z-score against the user's spending baseline, and flag outliers in either direction.

    The z-score is null if the baseline has too few rows or zero variance. The flag uses the unrounded score.
    """
    result = _apply_drift_rule(
        with_history(transactions, [_baseline_frame(rule)]), rule
    )
    return result.select(*transactions.columns, *_finding_columns(DRIFT))


def detect_all(transactions: DataFrame, config: RiskConfig = DEFAULTS) -> DataFrame:
    """Run all three detectors with one shared shuffle and no joins between their outputs."""
    return (
        with_history(
            transactions,
            [_burst_frame(config.velocity), _baseline_frame(config.drift)],
            previous=True,
        )
        .transform(_apply_travel_rule, config.travel)
        .transform(_apply_velocity_rule, config.velocity)
        .transform(_apply_drift_rule, config.drift)
        .transform(_with_pushdown_barrier)
        .select(
            *transactions.columns,
            *_finding_columns(TRAVEL),
            *_finding_columns(VELOCITY),
            *_finding_columns(DRIFT)
        )
    )


def select_detector_columns(signals: DataFrame, archetype: Archetype) -> DataFrame:
    """Select the columns of a detector's output table."""
    return signals.select(*schemas.DETECTOR_TABLE_COLUMNS[archetype])


def _with_pushdown_barrier(judged: DataFrame) -> DataFrame:
    """Block predicate pushdown on the flags with a single-row generator. Filters on the user are still pushed down.

    Pushing down a tier filter would inline every expression several times, producing a generated method that is too
    large for the JVM to compile.
    """
    non_flag_columns = [name for name in judged.columns if name not in FLAGS]
    return judged.select(*non_flag_columns, F.inline(F.array(F.struct(*FLAGS))))


def _finding_columns(archetype: Archetype) -> list[str]:
    return [
        name
        for name in schemas.DETECTOR_TABLE_COLUMNS[archetype]
        if name not in schemas.TRANSACTION_COLUMNS
    ]


def _burst_frame(rule: VelocityRule) -> WindowFrame:
    return WindowFrame("burst", farthest=rule.window)


def _baseline_frame(rule: DriftRule) -> WindowFrame:
    return WindowFrame("baseline", farthest=rule.baseline, nearest=rule.gap)


def _apply_travel_rule(history: DataFrame, rule: TravelRule) -> DataFrame:
    deltas = {
        "time_gap_hours": F.col("micros_since_previous") / MICROS_PER_HOUR,
        "distance_miles": haversine_miles(
            *map(F.col, ("prev_latitude", "prev_longitude", "latitude", "longitude"))
        ),
    }
    speed = F.try_divide("distance_miles", "time_gap_hours")
    return history.withColumns(deltas).withColumns(
        {"ground_speed_mph": speed, TRAVEL.flag: exceeds(speed, rule.max_mph)}
    )


def _apply_velocity_rule(history: DataFrame, rule: VelocityRule) -> DataFrame:
    burst = _burst_frame(rule)
    moments = burst.moments
    return history.withColumns(
        {
            "txn_count_60s": burst.rows,
            "amount_sum_60s": F.when(
                moments.amounts > 0, moments.cents / CENTS_PER_UNIT
            ),
            "amount_avg_60s": cents_to_amount(moments.mean_cents()),
            VELOCITY.flag: burst.rows >= rule.min_count,
        }
    )


def _apply_drift_rule(history: DataFrame, rule: DriftRule) -> DataFrame:
    baseline = _baseline_frame(rule)
    moments = baseline.moments
    scaled_columns = {
        "_deviation": moments.scaled_deviation(),
        "_distance": F.when(
            baseline.rows >= rule.min_history, moments.scaled_distance(F.col("amount"))
        ),
    }
    scaled_stddev, scaled_residual = map(F.col, scaled_columns)
    return history.withColumns(scaled_columns).withColumns(
        {
            "rolling_avg_30d": cents_to_amount(moments.mean_cents()),
            "rolling_std_30d": cents_to_amount(
                F.try_divide(scaled_stddev, moments.amounts)
            ),
            "txn_count_30d": baseline.rows,
            "z_score": rounded_ratio(scaled_residual, scaled_stddev, 4),
            DRIFT.flag: exceeds(
                F.abs(F.try_divide(scaled_residual, scaled_stddev)), rule.max_z
            ),
        }
    )
