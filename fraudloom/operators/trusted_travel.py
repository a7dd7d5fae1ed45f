"""Detect impossible travel relative to each user's last trusted location, called the *anchor*.

The basic detector compares against the previous transaction, so a legitimate payment after a distant fraudulent one
raises a second alert. Here a flagged transaction never becomes the anchor. Each result therefore depends on earlier
results, which a window function cannot express. Until a row is flagged, however, the anchor is simply the last row
with coordinates, which a window can find. Only the runs of rows between long time gaps that contain a flag need a
sequential, Arrow-batched scan.

Hot users are split into segments, each of which must start from the previous segment's final anchor. All segments
are scanned in parallel from a speculative start anchor, then rescanned with the anchors propagated from the previous
pass. Two scans converge once they trust the same transaction, so a few passes usually resolve the whole chain.
Speculation only affects performance: every pass resolves at least one more segment, and the result is exact.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudloom.config import DEFAULTS, TravelRule
from fraudloom.functions.clock import MICROS_PER_HOUR, to_micros
from fraudloom.functions.geo import EARTH_RADIUS_MILES, haversine_miles
from fraudloom.functions.risk import exceeds
from fraudloom.operators.skew import SEGMENT, plan_segments
from fraudloom.scratch import Scratch, keep


class Anchor(NamedTuple):
    """A trusted transaction used as the reference point for travel speed."""

    moment: int
    transaction_id: str
    latitude: float
    longitude: float


# (user id, segment id). Each scan covers one segment of one user.
SegmentKey = tuple[str, int]
AnchorsBySegment = dict[SegmentKey, Anchor | None]
_SEGMENT_KEY_COLUMNS = ("user_id", SEGMENT)
_POINT_COLUMNS = (*_SEGMENT_KEY_COLUMNS, *Anchor._fields)
_VERDICT_COLUMNS = ("anchor_transaction_id", "anchor_speed_mph", "trusted")


def trusted_location_travel(
    transactions: DataFrame, rule: TravelRule = DEFAULTS.travel
) -> DataFrame:
    """Return each transaction's anchor, the speed from that anchor, and whether it exceeds the rule's limit."""
    points = transactions.withColumn(
        "moment", to_micros(F.col("transaction_timestamp"))
    )
    position = F.struct("user_id", "moment", "transaction_id")
    segments = plan_segments(points, "user_id", [position], ["transaction_id"])
    segment_id = F.zeroifnull(segments.locate([position])[0]) if segments else F.lit(0)
    points = points.withColumn(SEGMENT, segment_id).select(
        *_POINT_COLUMNS, F.lit(False).alias("inherited")
    )
    if segments:
        points = keep(points)
        with Scratch(points.sparkSession) as scratch:
            anchors = _resolve_start_anchors(
                scratch.keep(points.where(segments.is_hot())), rule
            )
        points = points.unionByName(_anchors_to_rows(anchors, points))
    flag = exceeds(F.col("anchor_speed_mph"), rule.max_mph).alias(
        "flag_untrusted_travel"
    )
    anchored_df = _assign_anchors(points, rule).where(~F.col("inherited"))
    return anchored_df.select(
        "transaction_id", "user_id", "anchor_transaction_id", "anchor_speed_mph", flag
    )


def _resolve_start_anchors(points: DataFrame, rule: TravelRule) -> AnchorsBySegment:
    """Iteratively resolve the exact start anchor of each segment. Each pass collects one row per segment."""
    end_anchors = initial_end_anchors = _collect_final_anchors(points, rule)
    successors = {
        key: next_key
        for key, next_key in pairwise(sorted(end_anchors))
        if key[0] == next_key[0]
    }
    scan_results = {(key, None): anchor for key, anchor in end_anchors.items()}
    known: AnchorsBySegment = dict.fromkeys(end_anchors.keys() - successors.values())
    num_passes = 1
    while True:
        for key, next_key in successors.items():
            if key in known and (key, known[key]) in scan_results:
                known[next_key] = scan_results[key, known[key]]
        if len(known) == len(initial_end_anchors):
            return known
        # Reseed the guesses after 2, 4, 8, ... passes, giving propagation progressively longer to converge.
        if num_passes > 1 and num_passes.bit_count() == 1:
            end_anchors = _guess_anchors_from_last_location(initial_end_anchors, known)
        start_anchors = {
            successors[key]: anchor
            for key, anchor in end_anchors.items()
            if key in successors
        } | known
        candidates = {
            key: start
            for key, start in start_anchors.items()
            if key in successors and (key, start) not in scan_results
        }
        seed_points = _anchors_to_rows(candidates, points)
        rescan_df = points.join(
            F.broadcast(seed_points), list(_SEGMENT_KEY_COLUMNS), "left_semi"
        )
        end_anchors = _collect_final_anchors(rescan_df.unionByName(seed_points), rule)
        scan_results |= {
            (key, candidates[key]): anchor for key, anchor in end_anchors.items()
        }
        num_passes += 1


def _guess_anchors_from_last_location(
    end_anchors: AnchorsBySegment, known: AnchorsBySegment
) -> AnchorsBySegment:
    """Guess end anchors by assuming each user stays at their last resolved location.

    If a user transacts every few minutes in several cities, their anchor can never move to another city.
    """
    last_known = {
        user_id: known[user_id, segment_id] for user_id, segment_id in sorted(known)
    }
    return {
        key: anchor._replace(latitude=location.latitude, longitude=location.longitude)
        for key, anchor in end_anchors.items()
        if anchor and (location := last_known[key[0]])
    }


def _anchors_to_rows(anchors: AnchorsBySegment, template_df: DataFrame) -> DataFrame:
    """Convert anchors to seed rows. Each sorts first in its segment and is trusted because it has no predecessor."""
    rows = [(*key, *anchor, True) for key, anchor in anchors.items() if anchor]
    return template_df.sparkSession.createDataFrame(rows, template_df.schema)


def _collect_final_anchors(points: DataFrame, rule: TravelRule) -> AnchorsBySegment:
    last_trusted = F.max(F.when(F.col("trusted"), F.struct(*Anchor._fields)))
    end_anchors = (
        _assign_anchors(points, rule).groupBy(*_SEGMENT_KEY_COLUMNS).agg(last_trusted)
    )
    return {
        (user_id, segment_id): anchor and Anchor(*anchor)
        for user_id, segment_id, anchor in end_anchors.collect()
    }


def _assign_anchors(points: DataFrame, rule: TravelRule) -> DataFrame:
    """Add ``anchor_transaction_id``, ``anchor_speed_mph`` and ``trusted`` to each point."""
    segment_window = Window.partitionBy(*_SEGMENT_KEY_COLUMNS).orderBy(
        "moment", "transaction_id"
    )
    preceding_window = segment_window.rowsBetween(Window.unboundedPreceding, -1)
    has_location = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    hours = (F.col("moment") - F.col("last.moment")) / MICROS_PER_HOUR
    miles = haversine_miles(
        *map(F.col, ("last.latitude", "last.longitude", "latitude", "longitude"))
    )
    is_flagged = exceeds(F.col("anchor_speed_mph"), rule.max_mph)
    # After a gap long enough to travel half the Earth's circumference, a point is trusted regardless of its anchor.
    is_after_long_gap = has_location & (
        hours * rule.max_mph > math.pi * EARTH_RADIUS_MILES + 1
    )
    provisional_df = (
        points.withColumn(
            "last",
            F.last(
                F.when(has_location, F.struct(*Anchor._fields)), ignorenulls=True
            ).over(preceding_window),
        )
        .withColumn("anchor_transaction_id", F.col("last.transaction_id"))
        .withColumn("anchor_speed_mph", F.try_divide(miles, hours))
        .withColumns(
            {
                "trusted": has_location & ~is_flagged,
                "stretch": F.count_if(is_after_long_gap).over(preceding_window),
            }
        )
        .withColumn(
            "in_doubt",
            F.max(F.when(is_flagged, F.col("stretch")))
            .over(segment_window)
            .eqNullSafe(F.col("stretch")),
        )
    )
    resolved_df = provisional_df.where(~F.col("in_doubt")).select(
        *points.columns, *_VERDICT_COLUMNS
    )
    unresolved_df = provisional_df.where("in_doubt").select(
        *points.columns, "stretch", "last"
    )
    sorted_df = unresolved_df.sortWithinPartitions(
        *_SEGMENT_KEY_COLUMNS, "moment", "transaction_id"
    )
    return resolved_df.union(
        sorted_df.mapInPandas(_walker(rule.max_mph), resolved_df.schema.toNullable())
    )


def _walker(
    max_mph: float,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build the ``mapInPandas`` function that scans one sorted partition.

    The closure is pickled by value, so executors do not need this package installed.
    """

    def distance_miles(
        from_lat: float, from_lon: float, to_lat: float, to_lon: float
    ) -> float:
        lat_term = math.sin(math.radians(to_lat - from_lat) / 2)
        lon_term = math.sin(math.radians(to_lon - from_lon) / 2)
        haversine = (
            lat_term**2
            + math.cos(math.radians(from_lat))
            * math.cos(math.radians(to_lat))
            * lon_term**2
        )
        return (
            2 * EARTH_RADIUS_MILES * math.asin(math.sqrt(min(max(haversine, 0.0), 1.0)))
        )

    def scan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key = anchor_id = anchor_micros = anchor_location = None
        for batch in batches:
            results = []
            columns = (
                batch[name].tolist() for name in ("last", "stretch", *_POINT_COLUMNS)
            )
            for previous, *group_key, event_micros, transaction_id, lat, lon in zip(
                *columns
            ):
                if group_key != current_key:
                    current_key = group_key
                    anchor_id = previous["transaction_id"]
                    anchor_micros = previous["moment"]
                    anchor_location = previous["latitude"], previous["longitude"]
                is_trusted = not math.isnan(lat + lon)
                speed = math.nan
                if is_trusted and event_micros > anchor_micros:
                    speed = distance_miles(*anchor_location, lat, lon) / (
                        (event_micros - anchor_micros) / MICROS_PER_HOUR
                    )
                    is_trusted = speed <= max_mph
                results.append((anchor_id, speed, is_trusted))
                if is_trusted:
                    anchor_id = transaction_id
                    anchor_micros = event_micros
                    anchor_location = (lat, lon)
            yield batch.drop(columns=["last", "stretch"]).assign(
                **dict(zip(_VERDICT_COLUMNS, zip(*results)))
            )

    return scan_partition
