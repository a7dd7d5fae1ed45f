"""Joins and deduplication that use a Bloom filter to shuffle only the affected rows of a large table.

The relevant keys, such as duplicate ids, are added to a size-bounded Bloom filter, which is broadcast. It matches
every row with one of those keys, plus some false positives. Only these candidates are shuffled and compared on their
actual keys, so the filter never affects results. The false positive rate grows with the number of keys; in the worst
case every row is a candidate.

Inputs are scanned more than once, so they should be materialised or cheap to recompute.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.operators.joins import (
    get_broadcast_limit,
    is_broadcastable,
    semi_join,
    anti_join,
)
from fraudloom.operators.relational import union_by_name
from fraudloom.operators.skew import get_first_per_key
from fraudloom.scratch import keep

Materialiser = Callable[[DataFrame], DataFrame]

# Each key sets four bits in one word. Each bit index is the six-bit slice of the key's hash at one of these offsets.
_HASH_BIT_OFFSETS = (40, 46, 52, 58)


class BloomFilter(NamedTuple):
    """A Bloom filter of ``size`` words, stored as a table of non-zero words. Matches all rows if ``words`` is None."""

    key: Sequence[str]
    words: DataFrame | None = None
    size: int = 0

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return df if self.words is None else self._probe(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return df.limit(0) if self.words is None else self._probe(df, "left_anti")

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        word_index, mask = _hash_to_word_and_mask(F.xxhash64(*self.key), self.size)
        join_condition = [
            word_index == F.col("_word"),
            mask.bitwiseAND(F.bitwise_not("_bits")) == 0,
        ]
        return df.join(F.broadcast(self.words), join_condition, how)


def build_key_filter(
    df: DataFrame, key: Sequence[str], materialise: Materialiser = keep
) -> BloomFilter:
    """Build a Bloom filter of all keys in ``df``. DataFrames probed against it must have the same key types."""
    if not get_broadcast_limit(df):
        return BloomFilter(key)
    return _build_bloom_filter(
        df.select(F.xxhash64(*key).alias("hash")), key, materialise
    )


def build_duplicate_filter(
    df: DataFrame, key: Sequence[str], materialise: Materialiser = keep
) -> BloomFilter:
    """Build a Bloom filter of duplicate keys, shuffling only hashes.

    Small tables are not worth filtering and get a pass-through filter.
    """
    if not get_broadcast_limit(df) or is_broadcastable(df):
        return BloomFilter(key)
    hash_counts = df.groupBy(F.xxhash64(*key).alias("hash")).count()
    return _build_bloom_filter(hash_counts.filter(F.col("count") > 1), key, materialise)


def deduplicate(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    materialise: Materialiser = keep,
) -> DataFrame:
    """Keep the first row per key, like ``get_first_per_key``, optimised for mostly unique keys."""
    bloom_filter = build_duplicate_filter(df, key, materialise)
    return union_by_name(
        [
            get_first_per_key(bloom_filter.passing(df), key, order_by),
            bloom_filter.others(df),
        ]
    )


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, materialise: Materialiser = keep
) -> DataFrame:
    """Semi-join two potentially large DataFrames that have few keys in common."""
    if is_broadcastable(keys_df, key_count := keys_df.count()):
        return semi_join(df, keys_df, key_count)
    bloom_filter = build_duplicate_filter(
        union_by_name([df.select(*keys_df.columns), keys_df]),
        keys_df.columns,
        materialise,
    )
    return semi_join(bloom_filter.passing(df), bloom_filter.passing(keys_df))


def bloom_anti_join(
    df: DataFrame, keys_df: DataFrame, materialise: Materialiser = keep
) -> DataFrame:
    """Anti-join against a potentially large set of keys that matches a small fraction of ``df``."""
    if is_broadcastable(keys_df):
        return anti_join(df, F.broadcast(keys_df))
    bloom_filter = build_key_filter(keys_df, keys_df.columns, materialise)
    return anti_join(bloom_filter.passing(df), keys_df).union(bloom_filter.others(df))


def bloom_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    materialise: Materialiser = keep,
) -> DataFrame:
    """Left-join a narrow lookup table that matches a small fraction of ``df``."""
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), list(key), "left")
    bloom_filter = build_key_filter(lookup_df, key, materialise)
    return union_by_name(
        [
            bloom_filter.passing(df).join(lookup_df, list(key), "left"),
            bloom_filter.others(df),
        ]
    )


def _build_bloom_filter(
    hashes: DataFrame, key: Sequence[str], materialise: Materialiser
) -> BloomFilter:
    word_index, mask = _hash_to_word_and_mask(
        F.col("hash"), num_words := get_broadcast_limit(hashes)
    )
    return BloomFilter(
        key,
        materialise(
            hashes.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
        ),
        num_words,
    )


def _hash_to_word_and_mask(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    """Return the word index and bit mask for a hash."""
    bit_indices = (
        F.shiftrightunsigned(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _HASH_BIT_OFFSETS
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        for bit_index in bit_indices
    )
    return F.pmod(key_hash, F.lit(num_words)), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), masks
    )
