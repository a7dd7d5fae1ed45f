"""Near-duplicate document detection with SimHash.

Grouping scans the text once and never shuffles it. Fingerprints are deduplicated before the similarity search, so a
large group of exact duplicates costs no more than one document. Text that is null or has no words gets fingerprint zero
and is matched like any other. Rows with a null ``doc_id`` can connect other rows but never supply a group's id. Empty
input produces no groups.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fraudloom.llm.pigeonhole import (
    BITS,
    MAX_SLICE_ROWS,
    to_bit_matrix,
    find_spanning_edges,
)
from fraudloom.llm.udfs import map_texts
from fraudloom.operators.components import connected_components
from fraudloom.operators.joins import join_lookup, semi_join
from fraudloom.operators.sieve import bloom_anti_join
from fraudloom.scratch import Scratch, keep

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Largest batch of hashes whose per-bit counts cannot overflow uint16.
_HASH_BATCH_SIZE = 2**16 - 1


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a long: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A to Z are lowercased. Every occurrence of a shingle counts, and a text
    with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    return map_texts(
        text,
        lambda texts: [_compute_fingerprint(text, shingle_words) for text in texts],
        pa.int64(),
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component."""
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    return group_fingerprints(
        keep(documents.select("doc_id", fingerprint)), max_distance
    )


def group_fingerprints(
    df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_slice_rows: int = MAX_SLICE_ROWS,
) -> DataFrame:
    """Group materialised ``doc_id`` and ``fingerprint`` rows as in ``find_near_duplicate_groups``.

    The search is exact: no pair within ``max_distance`` is missed.
    """
    with Scratch(df.sparkSession) as scratch:
        by_fingerprint = df.groupBy("fingerprint")
        distinct = scratch.keep(
            by_fingerprint.agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
        )
        edges = find_spanning_edges(
            distinct.select("fingerprint"), max_distance, scratch, max_slice_rows
        )
        with_roots = distinct.join(
            connected_components(edges).toDF("fingerprint", "root"),
            "fingerprint",
            "left",
        )
        with_roots = scratch.keep(
            with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        group_sizes = with_roots.groupBy("root").agg(
            F.min("first").alias("component_id"), F.sum("n").alias("n")
        )
        duplicate_groups = scratch.keep(group_sizes.filter(F.col("n") > 1).drop("n"))
        component_lookup = join_lookup(
            with_roots, duplicate_groups, "root", ["fingerprint"], "inner"
        )
        component_lookup = keep(component_lookup.select("fingerprint", "component_id"))
    labelled = join_lookup(
        df.select("doc_id", "fingerprint"),
        component_lookup,
        "fingerprint",
        ["doc_id"],
        "left",
    )
    return labelled.select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows with the same id, including null, are kept or dropped together and deduplicated by text. If there are too many
    dropped ids to broadcast, a Bloom filter avoids shuffling most of the retained documents.
    """
    is_representative = F.coalesce(
        F.col("doc_id") == F.col("component_id"), F.lit(True)
    )
    by_doc_id = find_near_duplicate_groups(
        documents, shingle_words, max_distance
    ).groupBy("doc_id")
    id_summary = by_doc_id.agg(
        F.bool_or(is_representative).alias("stays"), F.count("*").alias("rows")
    )
    dropped_or_duplicate_ids = keep(
        id_summary.filter(~F.col("stays") | (F.col("rows") > 1))
    )
    unique_documents = bloom_anti_join(
        documents, dropped_or_duplicate_ids.select("doc_id")
    )
    retained_duplicate_ids = dropped_or_duplicate_ids.filter("stays").select("doc_id")
    if retained_duplicate_ids.isEmpty():
        return unique_documents
    return unique_documents.union(
        semi_join(documents, retained_duplicate_ids).dropDuplicates(["doc_id", "text"])
    )


def _compute_fingerprint(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bit_counts += to_bit_matrix(hashes[start : start + _HASH_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return (
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8").item()
    )
