"""Joins between a large table and a smaller one whose size is not known in advance.

The smaller side is counted, so it should be materialized or cheap to compute. It is broadcast if its row count is
within the broadcast limit; otherwise both sides are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.operators.skew import find_hot_keys

# Spark config key for the maximum number of rows to broadcast from a key set or narrow lookup table.
MAX_BROADCAST_ROWS_SETTING = "spark.fraudloom.maxBroadcastRows"
MAX_BROADCAST_ROWS = 500_000


def join_lookup(
    facts: DataFrame, lookup: DataFrame, key: str, id_columns: Sequence[str], how: str
) -> DataFrame:
    """Join a fact table (``inner`` or ``left``) to a narrow lookup table with one row per key.

    If a shuffle is required, hot keys are salted with a hash of ``id_columns`` to spread their rows across tasks.
    Only the lookup rows for hot keys are replicated.
    """
    if is_broadcastable(lookup):
        return facts.join(F.broadcast(lookup), key, how)
    hot_keys = find_hot_keys(facts, key, id_columns)
    if not hot_keys:
        return facts.join(lookup, key, how)
    key_type = facts.schema[key].dataType.simpleString()
    salt_counts = F.broadcast(
        facts.sparkSession.createDataFrame(
            list(hot_keys.items()), f"{key} {key_type}, _tasks int"
        )
    )
    num_salts = F.coalesce("_tasks", F.lit(1))
    salted_facts = facts.join(salt_counts, key, "left").withColumn(
        "_salt", F.pmod(F.hash(*id_columns), num_salts)
    )
    salted_lookup = lookup.join(salt_counts, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_facts.drop("_tasks")
        .join(salted_lookup.drop("_tasks"), [key, "_salt"], how)
        .drop("_salt")
    )


def semi_join(
    df: DataFrame, keys: DataFrame, key_count: int | None = None
) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all of its columns, using null-safe equality."""
    return _filter_by_keys(
        df,
        F.broadcast(keys) if is_broadcastable(keys, key_count) else keys,
        "left_semi",
    )


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that ``semi_join`` excludes. Spark picks the join strategy from its own size estimate of ``keys``."""
    return _filter_by_keys(df, keys, "left_anti")


def semi_join_if_small(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply ``semi_join`` if ``keys`` can be broadcast, otherwise return all rows. Callers must tolerate extra rows."""
    return (
        _filter_by_keys(df, F.broadcast(keys), "left_semi")
        if is_broadcastable(keys)
        else df
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count is within the broadcast limit."""
    return F.broadcast(df) if is_broadcastable(df) else df


def is_broadcastable(df: DataFrame, row_count: int | None = None) -> bool:
    """Return whether a narrow DataFrame is small enough to broadcast. Triggers a count unless ``row_count`` is given."""
    return (df.count() if row_count is None else row_count) <= get_broadcast_limit(df)


def get_broadcast_limit(df: DataFrame) -> int:
    """Return the broadcast row limit configured for the DataFrame's Spark session."""
    return int(
        df.sparkSession.conf.get(MAX_BROADCAST_ROWS_SETTING, str(MAX_BROADCAST_ROWS))
    )


def _filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_aliases = {name: f"_key_{name}" for name in keys.columns}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(keys.withColumnsRenamed(key_aliases), join_conditions, how)
