"""Ordered window operations that stay parallel under key skew.

A window sends all rows of a key to one task. These operators first sample the input to find *hot* keys, which have
too many rows for a single task. Each hot key is range-partitioned into consecutive *segments*, which are processed
in parallel and combined using one summary row per segment. Sampling only determines the segment boundaries: every
row is processed, and results never depend on the sample.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SEGMENT = "_segment"

# Spark config key for the row count at or below which a key is never worth splitting.
MIN_HOT_ROWS_SETTING = "spark.fraudloom.minHotKeyRows"
MIN_HOT_ROWS = 32_000
# Above this row count a key is hot even if the load is balanced across cores.
ALWAYS_HOT_ROWS = 8_000_000
# Limits the number of hot keys, boundaries and segment summaries so that they are safe to collect and broadcast.
# On very large inputs, the segment size grows to stay within this limit.
MAX_SEGMENTS = 100_000

_SAMPLES_PER_SEGMENT = 32
_MIN_SEGMENTS_PER_HOT_KEY = 8
_PARTITION_GROUPS = 512
# Under dynamic allocation, a job is planned before most of its executors exist.
_MIN_CORES = 8


@dataclass(frozen=True)
class Segments:
    """Segment boundaries for hot keys. A *position* is a struct of the key followed by the sort columns."""

    key: str
    hot_keys: tuple
    cuts_json: str
    cut_count: int
    position_type: str

    def is_hot(self) -> Column:
        return F.col(self.key).isin(*self.hot_keys)

    def hot_rows(self, rows: DataFrame) -> DataFrame:
        """Filter to rows with a hot key.

        The second predicate is redundant, but the optimizer constant-folds it when the query filters on a single
        key. If that key is not hot, this branch and everything derived from it are pruned from the plan.
        """
        return rows.filter(
            self.is_hot()
            & (F.array_position(F.lit(list(self.hot_keys)), F.col(self.key)) > 0)
        )

    def locate(self, positions: Sequence[Column]) -> Column:
        """Return an array of each position's segment id, or null if the key is not hot. Ids increase in sort order."""
        array_type = f"array<{self.position_type}>"
        # A JSON literal is constant-folded into a single array, regardless of the number of boundaries.
        boundaries = F.from_json(F.lit(self.cuts_json), array_type)
        search_strides = F.lit(
            [2**power for power in reversed(range(self.cut_count.bit_length()))]
        )

        def binary_search(position: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                return F.when(
                    F.try_element_at(boundaries, index + stride) <= position,
                    index + stride,
                ).otherwise(index)

            return F.aggregate(search_strides, F.lit(0), advance)

        return F.when(
            self.is_hot(),
            F.transform(F.array(*positions).cast(array_type), binary_search),
        )

    def earlier(self) -> WindowSpec:
        """Return a window over the preceding segments of the same key, given one summary row per segment."""
        return (
            Window.partitionBy(self.key)
            .orderBy(SEGMENT)
            .rowsBetween(Window.unboundedPreceding, -1)
        )


def plan_segments(
    rows: DataFrame, key: str, positions: Sequence[Column], id_columns: Sequence[str]
) -> Segments | None:
    """Choose boundaries that split each hot key into similarly sized segments. Return None if no key is hot.

    ``positions`` are the points in the key's sort order at which a row is processed, usually just its own position.
    ``id_columns`` must uniquely identify rows within a key. Keys must not be null.
    """
    segment_rows = _rows_per_segment(rows, key, id_columns)
    if segment_rows is None:
        return None
    fraction = _sample_fraction(segment_rows)
    stride = round(segment_rows * fraction) * len(positions)
    sample_df = _hash_sample(rows, id_columns, fraction).select(
        key, F.explode(F.array(*positions)).alias("position")
    )
    hot_keys, cuts_json, cut_count = (
        sample_df.withColumn(
            "rank", F.row_number().over(Window.partitionBy(key).orderBy("position"))
        )
        .filter(F.col("rank") % stride == 0)
        .agg(
            F.sort_array(F.collect_set(key)),
            F.to_json(F.sort_array(F.collect_list("position"))),
            F.count("*"),
        )
        .first()
    )
    position_type = sample_df.schema["position"].dataType.simpleString()
    return (
        Segments(key, tuple(hot_keys), cuts_json, cut_count, position_type)
        if hot_keys
        else None
    )


def find_hot_keys(rows: DataFrame, key: str, id_columns: Sequence[str]) -> dict:
    """Map each hot key to the number of tasks its rows should be distributed across."""
    segment_rows = _rows_per_segment(rows, key, id_columns)
    if segment_rows is None:
        return {}
    fraction = _sample_fraction(segment_rows)
    num_tasks = F.ceil(F.count("*") / (segment_rows * fraction)).alias("tasks")
    return dict(
        _hash_sample(rows, id_columns, fraction)
        .groupBy(key)
        .agg(num_tasks)
        .filter(F.col("tasks") > 1)
        .collect()
    )


def running_totals(
    rows: DataFrame, key: str, order_by: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum per key, including the current row, for each named non-null expression in ``values``.

    ``order_by`` must uniquely identify rows within a key. ``rows`` is scanned more than once, so it should be
    materialised or cheap to recompute.
    """
    position = F.struct(key, *order_by)
    segments = plan_segments(rows, key, [position], order_by)
    running_window = Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    if segments is None:
        return rows.withColumns(
            {
                name: F.sum(value).over(running_window.partitionBy(key))
                for name, value in values.items()
            }
        )

    segmented_df = rows.withColumn(
        SEGMENT, F.zeroifnull(segments.locate([position])[0])
    )
    segment_offsets = (
        segments.hot_rows(segmented_df)
        .groupBy(key, SEGMENT)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .withColumns({name: F.sum(name).over(segments.earlier()) for name in values})
        .select(key, SEGMENT, F.struct(*values).alias("_carried"))
    )
    segment_window = running_window.partitionBy(key, SEGMENT)
    return (
        segmented_df.withColumns(
            {name: F.sum(value).over(segment_window) for name, value in values.items()}
        )
        .join(F.broadcast(segment_offsets), [key, SEGMENT], "left")
        .withColumns(
            {
                name: F.col(name) + F.zeroifnull(F.col("_carried")[name])
                for name in values
            }
        )
        .drop(SEGMENT, "_carried")
    )


def with_neighbours(
    rows: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with the per-key lag and lead of ``order_by`` and ``columns``, or null.

    ``order_by`` must uniquely identify rows within a key. ``rows`` is scanned more than once, so it should be
    materialised or cheap to recompute.
    """
    position = F.struct(key, *order_by)
    row_struct = F.struct(*order_by, *columns)

    def build_lag_lead(
        lag_value: Column, lead_value: Column, window: WindowSpec
    ) -> dict[str, Column]:
        return {
            "previous": F.lag(lag_value).over(window),
            "next": F.lead(lead_value).over(window),
        }

    segments = plan_segments(rows, key, [position], order_by)
    if segments is None:
        return rows.withColumns(
            build_lag_lead(
                row_struct, row_struct, Window.partitionBy(key).orderBy(*order_by)
            )
        )

    segmented_df = rows.withColumn(
        SEGMENT, F.zeroifnull(segments.locate([position])[0])
    )
    boundary_neighbours = (
        segments.hot_rows(segmented_df)
        .groupBy(key, SEGMENT)
        .agg(F.max(row_struct).alias("_last"), F.min(row_struct).alias("_first"))
        .withColumns(
            build_lag_lead(
                F.col("_last"),
                F.col("_first"),
                Window.partitionBy(key).orderBy(SEGMENT),
            )
        )
        .select(key, SEGMENT, F.struct("previous", "next").alias("_carried"))
    )
    neighbour_columns = build_lag_lead(
        row_struct, row_struct, Window.partitionBy(key, SEGMENT).orderBy(*order_by)
    )
    return (
        segmented_df.withColumns(neighbour_columns)
        .join(F.broadcast(boundary_neighbours), [key, SEGMENT], "left")
        .withColumns(
            {
                name: F.coalesce(name, F.col("_carried")[name])
                for name in neighbour_columns
            }
        )
        .drop(SEGMENT, "_carried")
    )


def get_first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key according to ``order_by``.

    Spark also applies this rank filter before the shuffle, so each input partition shuffles at most one row per key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def partition_group() -> Column:
    """Bucket each row's input partition id into a fixed number of groups.

    Merging partial results by group first prevents a single task from receiving a result from every partition.
    """
    return F.spark_partition_id() % _PARTITION_GROUPS


def _rows_per_segment(
    rows: DataFrame, key: str, id_columns: Sequence[str]
) -> int | None:
    """Return the target row count per segment, or None if no key exceeds one core's fair share of the rows."""
    spark = rows.sparkSession
    min_hot_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS)))
    fraction = _sample_fraction(min_hot_rows)
    key_counts = (
        _hash_sample(rows, id_columns, fraction)
        .groupBy(key)
        .agg((F.count("*") / fraction).alias("rows"))
    )
    total_rows, max_key_rows = key_counts.agg(F.sum("rows"), F.max("rows")).first()
    if total_rows is None:
        return None
    num_cores = max(spark.sparkContext.defaultParallelism, _MIN_CORES)
    hot_threshold = max(min_hot_rows, min(total_rows / num_cores, ALWAYS_HOT_ROWS))
    segment_rows = max(
        1, hot_threshold / _MIN_SEGMENTS_PER_HOT_KEY, total_rows / MAX_SEGMENTS
    )
    return (
        int(segment_rows) if max_key_rows > max(hot_threshold, segment_rows) else None
    )


def _sample_fraction(segment_rows: int) -> float:
    return min(1.0, _SAMPLES_PER_SEGMENT / segment_rows)


def _hash_sample(rows: DataFrame, id_columns: Sequence[str], share: float) -> DataFrame:
    """Sample by hash. Unlike ``DataFrame.sample``, this is pushed down below a deduplication on the same columns."""
    return rows.filter(
        F.shiftrightunsigned(F.xxhash64(*id_columns), 11) < int(share * 2**53)
    )
