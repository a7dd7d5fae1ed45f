"""Relational helpers shared by several operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` tells the optimizer it is empty, so no tasks are scheduled for it."""
    return spark.createDataFrame([], schema).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row without a join."""
    unioned = union_by_name(single_row_dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def top_n(
    df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    position: str = "list_position",
) -> DataFrame:
    """Return the first ``limit`` rows, numbered from 1. ``order_by`` must define a total order.

    Each partition keeps only its top rows, which avoids a full sort and leaves only ``limit`` rows for the window.
    """
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias(position), "*")
    )


def sample_by_hash(df: DataFrame, columns: Sequence[str], limit: int) -> DataFrame:
    """Sample up to ``limit`` rows with the lowest hashes of ``columns``, independently of partitioning.

    A pre-filter drops nearly all other rows so that each partition need not shuffle ``limit`` rows. ``df`` is read twice.
    """
    hash_fraction = F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53
    return (
        df.filter(hash_fraction < (2 * limit + 100) / max(df.count(), 1))
        .orderBy(hash_fraction, *columns)
        .limit(limit)
    )
