"""Compare each document with its neighbour by id, or with other versions of its text.

Crawls and edit histories assign ids sequentially, so neighbours are the most likely near-duplicates. All documents are
paired in one shuffle, without an unpartitioned window.

Null texts are treated as empty, and texts are never truncated. Null ids sort below all others. Rows with the same id
are ordered by text within a single task. Other columns are ignored regardless of their names, and an empty input
produces an empty result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudloom.llm.edit_fingerprints import Embedding
from fraudloom.llm.udfs import chunked_udf, sanitise_text
from fraudloom.scratch import Scratch

BYTES_PER_TASK = 2**26
# Approximate cap on the range bounds collected to the driver and sent with each task. Beyond it, ranges grow instead.
MAX_RANGES = 2**21

_RANGES_PER_TASK = 16
# Estimated per-row overhead, excluding the text.
_ROW_BYTES = 400
_MIN_ID = -(2**63)
_RANGES_TYPE = pa.list_(pa.int64())


def with_next_document(
    documents: DataFrame,
    embedding: Embedding = Embedding(),
    task_bytes: int = BYTES_PER_TASK,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``fingerprint``, plus ``next_text`` and ``next_fingerprint`` by descending id.

    The smallest id wraps around to the largest. Ids are split into ranges of roughly equal byte size, each ending at an
    existing id. That boundary row is replicated to the range above. ``task_bytes`` only affects partitioning.
    """
    texts = documents.select("doc_id", sanitise_text(F.col("text")).alias("text"))
    range_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MIN_ID))
    bounds, num_tasks = _sample_range_bounds(texts, range_key, task_bytes)

    def assign_ranges(keys: pa.Array) -> pa.Array:
        range_ids = np.searchsorted(bounds, keys.to_numpy())
        assignments = zip(range_ids.tolist(), bounds[range_ids] == keys.to_numpy())
        return pa.array(
            [
                [i, (i + 1) % len(bounds)] if is_boundary else [i]
                for i, is_boundary in assignments
            ],
            _RANGES_TYPE,
        )

    fingerprinted_df = texts.withColumn(
        "fingerprint", embedding.fingerprint(F.col("text"))
    )
    exploded_df = fingerprinted_df.select(
        "*",
        F.posexplode(chunked_udf(assign_ranges, _RANGES_TYPE)(range_key)).alias(
            "visitor", "range"
        ),
    )
    range_window = Window.partitionBy("range").orderBy(
        F.desc("visitor"), "doc_id", "text"
    )
    neighbour_columns = {
        f"next_{name}": F.lag(name).over(range_window)
        for name in ("text", "fingerprint")
    }
    paired_df = exploded_df.repartition(num_tasks, "range").withColumns(
        neighbour_columns
    )
    return paired_df.filter(F.col("visitor") == 0).drop("visitor", "range")


def with_comparisons(
    df: DataFrame, *versions: str, embedding: Embedding = Embedding()
) -> DataFrame:
    """Compare ``text`` with each ``<version>_text``, and add ``near_<version>`` and ``distance_<version>``.

    ``near_<version>`` is the fingerprint similarity. ``distance_<version>`` is the edit distance if the texts share a
    band and are within the distance limit, and null otherwise. Missing fingerprint columns are also added.
    """
    prefixes = ["", *(f"{version}_" for version in versions)]
    fingerprint_inputs = {
        f"{prefix}fingerprint": F.col(f"{prefix}text") for prefix in prefixes
    }
    missing_columns = {
        name: embedding.fingerprint(text)
        for name, text in fingerprint_inputs.items()
        if name not in df.columns
    }
    comparisons = embedding.compare(
        *((text, F.col(name)) for name, text in fingerprint_inputs.items())
    )
    results = {
        f"{name}_{version}": F.col("_verdicts")[index][field]
        for name, field in (("near", "likeness"), ("distance", "distance"))
        for index, version in enumerate(versions)
    }
    return (
        df.withColumns(missing_columns)
        .withColumn("_verdicts", comparisons)
        .withColumns(results)
        .drop("_verdicts")
    )


def _sample_range_bounds(
    texts: DataFrame, range_key: Column, task_bytes: int
) -> tuple[np.ndarray, int]:
    """Return the ranges' upper bounds and the task count. Ids are sampled as bounds in proportion to their bytes."""
    spark = texts.sparkSession
    with Scratch(spark) as scratch:
        sizes = scratch.keep(
            texts.select(
                range_key.alias("id"),
                (F.octet_length("text") + _ROW_BYTES).alias("bytes"),
            )
        )
        total_bytes, max_id = sizes.agg(
            F.zeroifnull(F.sum("bytes")), F.zeroifnull(F.max("id"))
        ).first()
        num_tasks = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            total_bytes // task_bytes,
        )
        range_bytes = max(
            total_bytes / min(_RANGES_PER_TASK * num_tasks, MAX_RANGES), 1.0
        )
        is_boundary = (
            F.shiftrightunsigned(F.xxhash64("id"), 11) / 2**53
            < F.col("bytes") / range_bytes
        )
        bounds = (
            sizes.filter(is_boundary).select("id").distinct().toArrow()["id"].to_numpy()
        )
    return np.union1d(bounds, [max_id]), num_tasks
