"""Per-user spending baselines from sigma clipping, iterated until no outliers remain.

A user's retained amounts always form an interval, so each iteration only narrows two bounds. Equal amounts are
pre-aggregated into counts. For a typical user, all iterations run inside one expression. Users with thousands of
distinct amounts are never collected into one row or task: each of their iterations is a distributed aggregation.

An iteration uses exact arithmetic unless it includes an extremely large amount. It then falls back to floating point,
and later iterations are exact again once that amount has been removed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.functions.exact import (
    CENTS_PER_UNIT,
    MAX_EXACT_AMOUNT,
    WIDE_INTEGER,
    Moments,
    WideMoments,
    to_cents_double,
)
from fraudloom.operators.joins import join_lookup
from fraudloom.scratch import Scratch, keep

MAX_AMOUNTS_IN_ONE_ROW = 4096

_KEY_COLUMNS = ("user_id", "value")
# State after an iteration: the sums over the retained amounts, and the resulting bounds for the next iteration.
_SUMS_TYPE = f"struct<amounts:bigint,cents:{WIDE_INTEGER},squares:{WIDE_INTEGER},vast_cents:double,vast_squares:double>"
_STATE_TYPE = f"struct<kept:{_SUMS_TYPE},low:double,high:double,removed:bigint,rounds:int,settled:boolean>"
# Floating-point bounds are widened by this factor so that rounding cannot drop an amount exactly on a bound.
_TOLERANCE_FACTOR = 1 + 1e-9


def clipped_spending_baselines(
    transactions: DataFrame, max_z: float = 3.0
) -> DataFrame:
    """Compute each user's mean and standard deviation after iteratively dropping amounts beyond ``max_z`` sigma."""
    if max_z < 1:
        raise ValueError(
            "max_z must be at least 1, or a pass could remove every amount"
        )
    valid_amounts = transactions.select(
        "user_id", to_cents_double(F.col("amount")).alias("value")
    ).dropna(subset="value")
    amounts = keep(
        valid_amounts.groupBy("user_id", "value").agg(F.count("*").alias("copies"))
    )
    distinct_counts = amounts.groupBy("user_id").agg(
        F.count("*").alias("distinct_amounts")
    )
    skewed_users = keep(
        distinct_counts.filter(F.col("distinct_amounts") > MAX_AMOUNTS_IN_ONE_ROW)
    )
    if skewed_users.isEmpty():
        states = _clip_in_arrays(amounts, max_z)
    else:
        joined = join_lookup(amounts, skewed_users, "user_id", _KEY_COLUMNS, "left")
        is_skewed = F.col("distinct_amounts").isNotNull()
        states = _clip_in_arrays(joined.filter(~is_skewed), max_z).union(
            _clip_by_aggregation(joined.filter(is_skewed), max_z)
        )
    moments = _to_moments(F.col("state.kept"))
    return states.select(
        "user_id",
        moments.amounts.alias("kept_count"),
        F.col("state.removed").alias("removed_count"),
        "state.rounds",
        (moments.mean_cents() / CENTS_PER_UNIT).alias("clipped_avg"),
        (moments.deviation_cents() / CENTS_PER_UNIT).alias("clipped_std"),
    )


def _clip_in_arrays(amounts: DataFrame, max_z: float) -> DataFrame:
    def run_iteration(state: Column, _: Column) -> Column:
        def accumulate(acc: Column, item: Column) -> Column:
            sums = (
                acc[name] + value
                for name, value in _sum_terms(item["value"], item["copies"]).items()
            )
            return F.when(
                _in_bounds(item["value"], state), F.struct(*sums).cast(_SUMS_TYPE)
            ).otherwise(acc)

        zero_sums = F.expr("struct(0, 0, 0, 0, 0)").cast(_SUMS_TYPE)
        next_state = F.aggregate(
            "items",
            zero_sums,
            accumulate,
            lambda totals: _advance_state(state, totals, max_z),
        )
        return F.when(state["settled"], state).otherwise(next_state)

    # Until convergence, every iteration after the first removes an item, so one iteration per item is always enough.
    user_amounts = amounts.groupBy("user_id").agg(
        F.collect_list(F.struct("value", "copies")).alias("items")
    )
    return user_amounts.select(
        "user_id", F.aggregate("items", _initial_state(), run_iteration).alias("state")
    )


def _clip_by_aggregation(amounts: DataFrame, max_z: float) -> DataFrame:
    with Scratch(amounts.sparkSession) as scratch:
        amounts = scratch.keep(amounts)
        states = scratch.keep(
            amounts.select("user_id").distinct().withColumn("state", _initial_state())
        )
        sums = F.struct(
            *map(F.sum, _sum_terms(F.col("value"), F.col("copies")).values())
        ).cast(_SUMS_TYPE)
        while not (unconverged := states.filter(~F.col("state.settled"))).isEmpty():
            next_states = (
                join_lookup(amounts, unconverged, "user_id", _KEY_COLUMNS, "inner")
                .filter(_in_bounds(F.col("value"), F.col("state")))
                .groupBy("user_id", "state")
                .agg(sums.alias("kept"))
                .select(
                    "user_id",
                    _advance_state(F.col("state"), F.col("kept"), max_z).alias("state"),
                )
            )
            states = scratch.keep(
                states.filter("state.settled").unionByName(next_states)
            )
        return keep(states)


def _initial_state() -> Column:
    return F.expr("struct(NULL, double('-inf'), double('inf'), 0, 0, false)").cast(
        _STATE_TYPE
    )


def _advance_state(state: Column, sums: Column, max_z: float) -> Column:
    """Return the next state, given the ``sums`` over the amounts within the current bounds."""
    moments = _to_moments(sums)
    exact = moments.exact
    dropped_count = state["kept"]["amounts"] - moments.amounts
    # In integer arithmetic, an amount is retained if abs(amount * count - sum) <= exact_radius.
    scaled_radius = max_z * exact.scaled_deviation()
    exact_radius = (scaled_radius - scaled_radius % 1).cast(WIDE_INTEGER)
    approx_radius = F.nullifzero(max_z * _TOLERANCE_FACTOR * moments.deviation_cents())
    low = F.coalesce(
        -_floor_divide(exact_radius - exact.cents, exact.amounts),
        moments.mean_cents() - approx_radius,
    )
    high = F.coalesce(
        _floor_divide(exact_radius + exact.cents, exact.amounts),
        moments.mean_cents() + approx_radius,
    )
    return F.struct(
        sums,
        F.greatest(state["low"], low),
        F.least(state["high"], high),
        state["removed"] + F.zeroifnull(dropped_count),
        state["rounds"] + F.when(dropped_count > 0, 1).otherwise(0),
        dropped_count.eqNullSafe(0),
    ).cast(_STATE_TYPE)


def _in_bounds(value: Column, state: Column) -> Column:
    return value.between(state["low"], state["high"])


def _floor_divide(dividend: Column, divisor: Column) -> Column:
    return ((dividend - F.pmod(dividend, divisor)) / divisor).cast("double")


def _sum_terms(value: Column, count: Column) -> dict[str, Column]:
    """Return the contribution to each sum of an amount in cents that occurs ``count`` times."""
    is_oversized = F.abs(value) > MAX_EXACT_AMOUNT * CENTS_PER_UNIT
    cents = F.when(is_oversized, 0).otherwise(value).cast("long")
    oversized = F.when(is_oversized, value).otherwise(0)
    total = cents.cast(WIDE_INTEGER) * count
    return {
        "amounts": count,
        "cents": total,
        "squares": total * cents,
        "vast_cents": oversized * count,
        "vast_squares": oversized * oversized * count,
    }


def _to_moments(sums: Column) -> WideMoments:
    cents = F.when(sums["vast_squares"] == 0, sums["cents"].try_cast("long"))
    approx_sums = (
        sums[name].cast("double") + sums[f"vast_{name}"]
        for name in ("cents", "squares")
    )
    return WideMoments(Moments(sums["amounts"], cents, sums["squares"]), *approx_sums)
