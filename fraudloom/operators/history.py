"""Per-user history features: lag columns from the previous transaction and totals over trailing window frames.

A frame's total is the difference of two running totals, so the cost is linear regardless of frame size, and all
frames share one shuffle and one sort.

Each user is normally one window partition. To handle skew, a hot user is split into segments, each its own partition.
Their transactions are then also copied, as narrow *replicas*, to the segments in which they enter or leave a frame.
In the segments in between, such a transaction is in every row's frame, so it is pre-aggregated into one *carryover*
row per segment.

No intermediate results are materialized. Both plans are lazy, so unused columns are pruned and filters on the user are
pushed below the windows. Computing the carryover takes a second pass over the few columns that it needs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudloom import schemas
from fraudloom.functions.clock import (
    timestamp_ntz_literal,
    timedelta_to_micros,
    to_micros,
)
from fraudloom.functions.exact import WideMoments, split_cents
from fraudloom.operators.skew import SEGMENT, Segments, get_first_per_key, plan_segments

# Maps each lag column to its source column. The first two entries define the sort order of transactions.
_PREVIOUS_COLUMNS = {
    "prev_timestamp": "transaction_timestamp",
    "prev_transaction_id": "transaction_id",
    "prev_city": "city",
    "prev_latitude": "latitude",
    "prev_longitude": "longitude",
    "_previous_time": "_time",
}

_MEASURES = {"rows": "count(*)", **WideMoments.measures("_cents", "_vast")}
_REPLICA_COLUMNS = ("user_id", "transaction_id", "_time", "_cents", "_vast")


@dataclass(frozen=True)
class WindowFrame:
    """A per-user range frame from ``farthest`` to ``nearest`` before the current transaction, both bounds inclusive."""

    name: str
    farthest: timedelta
    nearest: timedelta = timedelta(0)

    @property
    def delays(self) -> tuple[int, int]:
        """Microsecond offsets from a transaction's timestamp to its frame entry (inclusive) and exit (exclusive)."""
        return timedelta_to_micros(self.nearest), timedelta_to_micros(self.farthest) + 1

    @property
    def totals(self) -> dict[str, str]:
        """A mapping from each column that ``with_history`` adds for this frame to the measure that it sums."""
        return {f"{self.name}_{measure}": measure for measure in _MEASURES}

    @property
    def rows(self) -> Column:
        """The number of transactions in the frame, including those with null amounts."""
        return F.col(f"{self.name}_rows")

    @property
    def moments(self) -> WideMoments:
        """The statistical moments of the amounts in the frame."""
        return WideMoments.from_columns(f"{self.name}_")


def with_history(
    transactions: DataFrame, frames: Sequence[WindowFrame] = (), previous: bool = False
) -> DataFrame:
    """Add the totals of each frame and, if ``previous`` is set, ``schemas.LAG_COLUMNS`` and ``micros_since_previous``.

    Every transaction must have a user, a timestamp and a unique id. Timestamp ties are broken by id.
    """
    event_micros, (cents, overflow_cents) = to_micros(
        F.col("transaction_timestamp")
    ), split_cents(F.col("amount"))
    df = transactions.withColumns(
        {"_time": event_micros, "_cents": cents, "_vast": overflow_cents}
    )
    positions = _frame_positions(frames)
    segments = plan_segments(df, "user_id", positions, ["transaction_id"])
    if segments is None:
        df = _compute_partition_history(df, ["user_id"], frames, previous)
    else:
        segmented = df.withColumn("_segments", segments.locate(positions))
        partials = _compute_partition_history(
            _replicate_to_segments(segmented), ["user_id", SEGMENT], frames, previous
        ).filter(F.col("_echo") == 0)
        df = _apply_carryover(
            partials,
            _compute_carryover(segmented, segments, frames, previous),
            frames,
            previous,
        )
    history_columns = [name for frame in frames for name in frame.totals]
    if previous:
        history_columns += [
            *schemas.LAG_COLUMNS,
            (F.col("_time") - F.col("_previous_time")).alias("micros_since_previous"),
        ]
    return df.select(*transactions.columns, *history_columns)


def history_since(transactions: DataFrame, start: datetime) -> DataFrame:
    """Return transactions at or after ``start``, plus each user's latest transaction before it.

    This is sufficient history for any transaction whose frames begin at or after ``start``.
    """
    is_recent = F.col("transaction_timestamp") >= timestamp_ntz_literal(start)
    return transactions.filter(is_recent).unionByName(
        get_latest_per_user(transactions.filter(~is_recent))
    )


def get_latest_per_user(transactions: DataFrame) -> DataFrame:
    """Return the latest transaction for each user."""
    return get_first_per_key(
        transactions,
        ["user_id"],
        [F.desc("transaction_timestamp"), F.desc("transaction_id")],
    )


def _compute_partition_history(
    df: DataFrame,
    partition_by: Sequence[str],
    frames: Sequence[WindowFrame],
    previous: bool,
) -> DataFrame:
    """Compute lag columns and frame totals using only the rows within each window partition."""
    # User ids share a common prefix, which makes Spark's prefix sort ineffective. Sorting by a hash first avoids this.
    df = df.withColumn("_hash", F.hash(*partition_by))
    if previous:
        lag_window = Window.partitionBy("_hash", *partition_by).orderBy(
            "_time", "transaction_id"
        )
        df = df.withColumns(
            {
                name: F.lag(source).over(lag_window)
                for name, source in _PREVIOUS_COLUMNS.items()
            }
        )
    totals = {}
    window_sql = f"PARTITION BY _hash, {', '.join(partition_by)} ORDER BY _time RANGE BETWEEN UNBOUNDED PRECEDING"
    for frame in frames:
        entered, exited = (
            _measure_expressions(f"OVER ({window_sql} AND {offset} PRECEDING)")
            for offset in frame.delays
        )
        totals |= {
            name: F.expr(f"{entered[measure]} - {exited[measure]}")
            for name, measure in frame.totals.items()
        }
    return df.withColumns(totals)


def _measure_expressions(over_clause: str = "") -> dict[str, str]:
    """Build each measure's SQL aggregate or window expression, with nulls coalesced to 0."""
    return {
        measure: f"coalesce({aggregate} {over_clause}, 0)"
        for measure, aggregate in _MEASURES.items()
    }


def _frame_positions(frames: Sequence[WindowFrame]) -> list[Column]:
    """Return a transaction's own sort key, followed by those of its entry and exit events for each frame.

    Entry and exit events sort before all transactions with the same timestamp, whose frames already reflect them.
    """
    events = [
        (0, True),
        *((offset, False) for frame in frames for offset in frame.delays),
    ]
    return [
        F.expr(
            f"struct(user_id, _time + {offset} AS moment, {is_own} AS own, transaction_id)"
        )
        for offset, is_own in events
    ]


def _replicate_to_segments(segmented: DataFrame) -> DataFrame:
    """Emit each transaction in its own segment (``_echo`` is 0), plus a narrow replica in each of its other segments."""
    exploded = segmented.select(
        "*", F.posexplode_outer(F.array_distinct("_segments")).alias("_echo", SEGMENT)
    )
    replica_index = F.zeroifnull("_echo")
    payload_columns = [
        name
        for name in segmented.columns
        if name not in (*_REPLICA_COLUMNS, "_segments")
    ]
    return exploded.select(
        *_REPLICA_COLUMNS,
        *(
            F.when(replica_index == 0, F.col(name)).alias(name)
            for name in payload_columns
        ),
        F.zeroifnull(SEGMENT).alias(SEGMENT),
        replica_index.alias("_echo"),
    )


def _compute_carryover(
    segmented: DataFrame,
    segments: Segments,
    frames: Sequence[WindowFrame],
    previous: bool,
) -> DataFrame:
    """Compute the state that each segment of a hot user needs from earlier segments.

    This is the last transaction before the segment, plus the totals of transactions that stay in a frame for the
    entire segment but are not replicated to it.
    """
    lag_struct = F.struct(
        *(F.col(source).alias(name) for name, source in _PREVIOUS_COLUMNS.items())
    )
    # Pre-aggregate transactions that map to the same segments. Each segment boundary adds at most one group per position.
    groups = (
        segments.hot_rows(segmented)
        .groupBy("user_id", "_segments")
        .agg(
            F.max(lag_struct).alias("last"),
            *(F.expr(sql).alias(name) for name, sql in _measure_expressions().items()),
        )
        .withColumn(SEGMENT, F.explode(F.array_distinct("_segments")))
    )
    segment = F.col(SEGMENT)
    segment_ids = F.col("_segments")
    preceding_window = segments.earlier()
    segment_aggs, carryover_columns = [], []
    if previous:
        segment_aggs.append(
            F.max(F.when(segment == segment_ids[0], F.col("last"))).alias("last")
        )
        carryover_columns.append(
            F.max("last").over(preceding_window).alias("_carried_previous")
        )
    # At the start of a segment, a frame contains the rows that entered earlier and have not yet exited. The window
    # already counts those present in the segment, so only the remainder is carried over.
    for index, frame in enumerate(frames):
        entry_segment = segment_ids[1 + 2 * index]
        exit_segment = segment_ids[2 + 2 * index]
        delta_sign = (segment == entry_segment).cast("int") - (
            segment == exit_segment
        ).cast("int")
        is_counted_locally = (
            (entry_segment < segment) & (segment <= exit_segment)
        ).cast("int")
        for name, measure in frame.totals.items():
            segment_aggs.append(
                F.sum(F.col(measure) * delta_sign).alias(f"{name}_inflow")
            )
            segment_aggs.append(
                F.sum(F.col(measure) * is_counted_locally).alias(f"{name}_visible")
            )
            initial_total = F.zeroifnull(F.sum(f"{name}_inflow").over(preceding_window))
            carryover_columns.append(
                (initial_total - F.col(f"{name}_visible")).alias(f"_carried_{name}")
            )
    return (
        groups.groupBy("user_id", SEGMENT)
        .agg(*segment_aggs)
        .select("user_id", SEGMENT, *carryover_columns)
    )


def _apply_carryover(
    partials: DataFrame,
    carryover: DataFrame,
    frames: Sequence[WindowFrame],
    previous: bool,
) -> DataFrame:
    updates = {
        name: F.col(name) + F.zeroifnull(f"_carried_{name}")
        for frame in frames
        for name in frame.totals
    }
    if previous:
        # Replicas have a null timestamp and never sort between a segment's own rows, so this matches only the first row.
        is_first_row = F.col("prev_timestamp").isNull()
        for name in _PREVIOUS_COLUMNS:
            updates[name] = F.when(
                is_first_row, F.col("_carried_previous")[name]
            ).otherwise(F.col(name))
    return partials.join(
        F.broadcast(carryover), ["user_id", SEGMENT], "left"
    ).withColumns(updates)
