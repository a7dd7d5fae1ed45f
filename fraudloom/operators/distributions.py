"""Exact order statistics and histograms."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.functions.exact import WIDE_INTEGER
from fraudloom.operators.relational import union_by_name
from fraudloom.operators.skew import running_totals
from fraudloom.scratch import keep

# Largest scaled magnitude that is binned with exact integer arithmetic.
_MAX_EXACT_VALUE = 1e29


def order_statistics(
    df: DataFrame, key: str, value: str, ranks: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Return each key's non-null values at the given ranks. Each rank is 1-based and a function of the non-null count.

    Unlike ``percentile``, this never collects a key's values in one task. The key must have low cardinality, such as
    month or cause, because the per-key totals are broadcast.
    """
    counts = keep(
        df.filter(F.col(value).isNotNull())
        .groupBy(key, value)
        .agg(F.count("*").alias("copies"))
    )
    totals = counts.groupBy(key).agg(F.sum("copies").alias("total"))
    ranked = running_totals(counts, key, [value], {"last_rank": F.col("copies")}).join(
        F.broadcast(totals), key
    )
    conditions = {
        name: F.col("last_rank") >= rank_fn(F.col("total"))
        for name, rank_fn in ranks.items()
    }
    return ranked.groupBy(key).agg(
        *(
            F.min(F.when(cond, F.col(value))).alias(name)
            for name, cond in conditions.items()
        )
    )


def to_histogram_input(df: DataFrame, column: str, digits: int, bins: int) -> DataFrame:
    """Prepare a column's non-null values for ``compute_histograms``, rounded to ``digits`` decimal places."""
    if bins < 1:
        raise ValueError("a histogram needs at least one bin")
    value = F.col(column)
    is_overflow = F.abs(value.cast("double")) > _MAX_EXACT_VALUE / 10**digits
    return df.filter(value.isNotNull()).select(
        F.lit(column).alias("measure"),
        F.lit(bins).alias("bins"),
        F.lit(10**digits).cast("long").alias("scale"),
        F.when(~is_overflow, value.cast(f"decimal(30,{digits})") * 10**digits)
        .cast(WIDE_INTEGER)
        .alias("units"),
        F.when(is_overflow, value.cast("double")).alias("vast"),
    )


def compute_histograms(*measures: DataFrame) -> DataFrame:
    """Count values in equal-width bins between each measure's minimum and maximum. Empty bins are omitted.

    Binning uses integer arithmetic, so a value on the edge between two bins always falls in the upper one. A measure
    falls back to floating point only if it has a value of thirty or more digits.
    """
    counts = keep(
        union_by_name(measures)
        .groupBy("measure", "bins", "scale", "units", "vast")
        .count()
    )
    value = F.coalesce("vast", F.col("units").cast("double") / F.col("scale"))
    measure_ranges = counts.groupBy("measure").agg(
        F.min("units").alias("low"),
        F.when(F.count("vast") == 0, F.max("units") - F.min("units")).alias("span"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
    )
    min_value = F.col("least")
    max_value = F.col("greatest")
    bins = F.col("bins")
    exact_bin_index = F.expr("IF(span = 0, 0, bins * (units - low) div span)")
    approx_bin_index = F.floor(
        bins * F.try_divide(value / 2 - min_value / 2, max_value / 2 - min_value / 2)
    )
    bin_number = F.least(
        bins, 1 + F.coalesce(exact_bin_index, approx_bin_index, F.lit(0))
    ).cast("int")

    def get_edge(edge_index: Column) -> Column:
        edge_numerator = F.col("low") * bins + F.col("span") * edge_index
        fraction = edge_index / bins
        approx_edge = min_value * (1 - fraction) + max_value * fraction
        return F.coalesce(
            edge_numerator.cast("double") / (bins * F.col("scale")), approx_edge
        )

    return (
        counts.join(F.broadcast(measure_ranges), "measure")
        .withColumns(
            {
                "bin_number": bin_number,
                "bin_start": get_edge(bin_number - 1),
                "bin_end": get_edge(bin_number),
            }
        )
        .groupBy("measure", "bin_number", "bin_start", "bin_end")
        .agg(F.sum("count").alias("count"))
    )
