"""Diagnostics for detector coverage gaps and input data quality issues."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom import schemas
from fraudloom.functions.clock import hours_between
from fraudloom.functions.geo import EARTH_RADIUS_MILES, haversine_miles
from fraudloom.functions.names import normalized_location_key
from fraudloom.operators.joins import join_lookup
from fraudloom.operators.skew import get_first_per_key
from fraudloom.scratch import keep
from fraudloom.vocabulary import TRAVEL

# Positions farther apart than this are considered to be in different cities.
MAX_POSITION_ERROR_MILES = 100.0
LATENESS_LIMITS_HOURS = (1, 6, 24, 72, 168, 720)
# Target bucket size for the self-join of positions that share a user and timestamp.
POSITIONS_PER_SLICE = 4096

_AXES = ("x", "y", "z")


def simultaneous_distant_payments(
    scores: DataFrame, min_miles: float = MAX_POSITION_ERROR_MILES
) -> DataFrame:
    """Return payments more than ``min_miles`` from another payment with the same user and timestamp.

    Their speed is undefined, so the travel detector misses them even though the travel is impossible. A bounding box
    per user and timestamp resolves nearly every payment. Only the remaining ones need pairwise comparison.
    """
    lat, lon = map(F.radians, schemas.COORDINATE_COLUMNS)
    axes = dict(
        zip(
            _AXES,
            (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)),
            strict=True,
        )
    )
    max_chord_sq = (2 * math.sin(min(min_miles / EARTH_RADIUS_MILES, math.pi) / 2)) ** 2
    columns = (*schemas.BASE_COLUMNS, "city", *schemas.COORDINATE_COLUMNS, "risk_score")
    group_key = F.struct("user_id", "transaction_timestamp").alias("instant")
    points = (
        keep(scores.dropna(subset=schemas.COORDINATE_COLUMNS).select(*columns))
        .select(group_key, "*")
        .withColumns(axes)
    )
    boxes = points.groupBy("instant").agg(
        *(F.array(F.min(axis), F.max(axis)).alias(f"{axis}_ends") for axis in axes)
    )
    lower, upper = (
        {axis: F.col(f"{axis}_ends")[index] for axis in axes} for index in (0, 1)
    )
    large_boxes = keep(
        boxes.filter(
            sum((upper[axis] - lower[axis]) ** 2 for axis in axes) > max_chord_sq
        )
    )
    with_bounds = keep(
        join_lookup(points, large_boxes, "instant", ["transaction_id"], "inner")
    )

    # Distances are squared chord lengths. Each face of the box contains a payment, so the farthest face gives a lower
    # bound on the distance to the farthest payment, and the farthest corner gives an upper bound.
    face_distances_sq = [
        F.greatest(F.col(axis) - lower[axis], upper[axis] - F.col(axis)) ** 2
        for axis in axes
    ]
    is_distant = F.greatest(*face_distances_sq) > max_chord_sq
    candidates = with_bounds.filter(sum(face_distances_sq) > max_chord_sq).withColumn(
        "point", F.struct("instant", *axes)
    )
    positions = keep(
        candidates.select("instant", *axes, is_distant.alias("is_distant")).distinct()
    )
    distant = keep(
        _find_distant_positions(positions, max_chord_sq)
        .select(F.struct("instant", *axes).alias("point"))
        .distinct()
    )
    confirmed = join_lookup(
        candidates.filter(~is_distant), distant, "point", ["transaction_id"], "inner"
    )
    return candidates.filter(is_distant).unionByName(confirmed).select(*columns)


def find_position_errors(
    signals: DataFrame, places: DataFrame, max_miles: float = MAX_POSITION_ERROR_MILES
) -> DataFrame:
    """Return transactions whose coordinates are far from their stated city in ``places``, with the likely error type.

    These terminal errors cause false travel alerts, so the output includes the travel flag. Location names are
    matched after normalizing case, whitespace and Unicode form.
    """
    unique_places = get_first_per_key(
        places.withColumn("place", normalized_location_key()), ["place"], ["place_id"]
    )
    centres = unique_places.select(
        "place", F.struct(*schemas.COORDINATE_COLUMNS).alias("centre")
    )

    def miles_from_centre(latitude: str, longitude: str) -> Column:
        return haversine_miles(
            *map(F.col, ("centre.latitude", "centre.longitude", latitude, longitude))
        )

    error_type = (
        F.when((F.col("latitude") == 0) & (F.col("longitude") == 0), "ZERO")
        .when(miles_from_centre("longitude", "latitude") <= max_miles, "SWAPPED")
        .otherwise("ELSEWHERE")
    )
    keyed_signals = signals.withColumn("place", normalized_location_key())
    columns = (
        "transaction_id",
        "merchant_name",
        *schemas.LOCATION_COLUMNS,
        *schemas.COORDINATE_COLUMNS,
    )
    return (
        join_lookup(keyed_signals, centres, "place", ["transaction_id"], "inner")
        .withColumns(
            {
                "miles_from_city": miles_from_centre("latitude", "longitude"),
                "fault": error_type,
            }
        )
        .filter(F.col("miles_from_city") > max_miles)
        .select(*columns, "miles_from_city", "fault", TRAVEL.flag)
    )


def summarise_arrival_delays(
    transactions: DataFrame, limits_hours: Sequence[int] = LATENESS_LIMITS_HOURS
) -> DataFrame:
    """Count the transactions and labeled frauds that would miss live scoring under each candidate lateness limit."""

    def build_lateness_metrics(limit: int) -> Column:
        is_late = F.col("delay_hours") > limit
        return F.struct(
            F.lit(limit).alias("limit_hours"),
            F.count_if(is_late).alias("late_transactions"),
            F.count_if(is_late & F.col("is_fraud")).alias("late_frauds"),
            F.try_divide(F.count_if(is_late), F.count("*")).alias("late_share"),
        )

    delays = transactions.withColumn(
        "delay_hours",
        hours_between(F.col("transaction_timestamp"), F.col("ingested_at")),
    )
    return delays.agg(
        F.array(*map(build_lateness_metrics, limits_hours)).alias("limits")
    ).select(F.inline("limits"))


def find_conflicting_deliveries(raw_transactions: DataFrame) -> DataFrame:
    """Return transaction ids with conflicting duplicate deliveries, and the columns that differ.

    Only the first delivery is scored, so these corrections are never applied in the warehouse. Values are compared
    by a 64-bit hash to avoid shuffling long strings.
    """
    value_columns = [
        name
        for name in schemas.RAW_TRANSACTIONS
        if name not in ("transaction_id", "ingested_at")
    ]
    differing_columns = (
        F.when(F.min(F.xxhash64(name)) != F.max(F.xxhash64(name)), name)
        for name in value_columns
    )
    delivery_stats = raw_transactions.groupBy("transaction_id").agg(
        F.count("*").alias("deliveries"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.concat_ws(", ", *differing_columns).alias("differing_columns"),
    )
    return delivery_stats.filter(F.col("differing_columns") != "")


def _find_distant_positions(positions: DataFrame, max_chord_sq: float) -> DataFrame:
    """Return unresolved positions whose squared chord distance to another in their group exceeds ``max_chord_sq``.

    Positions are grouped by user and timestamp. Large groups are hashed into buckets, and each pair of buckets gets
    its own join key to limit skew. The result may contain duplicates.
    """
    num_buckets = F.ceil(F.count("*") / POSITIONS_PER_SLICE).alias("slices")
    groups = positions.groupBy("instant").agg(
        num_buckets, F.bool_and("is_distant").alias("is_decided")
    )
    bucketed = (
        join_lookup(
            positions, groups.filter(~F.col("is_decided")), "instant", _AXES, "inner"
        )
        .withColumn("own", F.pmod(F.xxhash64(*_AXES), "slices"))
        .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    )
    right = bucketed.select(
        *(
            F.col(name).alias(f"other_{name}")
            for name in ("instant", "own", "met", *_AXES)
        )
    )
    join_condition = F.expr(
        "instant = other_instant AND own = other_met AND met = other_own"
    )
    exceeds_limit = (
        sum((F.col(axis) - F.col(f"other_{axis}")) ** 2 for axis in _AXES)
        > max_chord_sq
    )
    return bucketed.filter(~F.col("is_distant")).join(
        right.hint("merge"), join_condition & exceeds_limit, "left_semi"
    )
