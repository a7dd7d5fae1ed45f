"""Cluster near-duplicate documents by edit distance, using locality-sensitive hashing (LSH) on their fingerprints.

Exact duplicates are collapsed first. Texts connected by shared LSH bands form a candidate group (the ``neighbourhood``
column), and only those texts are shuffled. Each task takes a bounded *slice* of a group, verifies the pairs that share
a band and are not yet connected, and emits a spanning forest, so candidate pairs are never materialised as rows.

Most groups fit in one slice. Larger groups are hash-partitioned in two different ways, which connects a dense cluster
of near-duplicates in linear time. Slices of the texts left outside the largest cluster are then paired with every slice
of the group, each pair forming a *tile*, so the result is the same as verifying every pair that shares a band. This
costs the number of remaining texts times the group size: quadratic when many texts are just over the limit from each
other.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.llm.edit_distance import OVER_LIMIT, EditDistances
from fraudloom.llm.edit_fingerprints import MAX_EDIT_RATIO, Embedding
from fraudloom.llm.forests import UnionFind
from fraudloom.llm.udfs import sanitise_text
from fraudloom.operators.components import connected_components
from fraudloom.operators.joins import join_lookup, semi_join
from fraudloom.scratch import Scratch, keep

SLICE_BYTES = 2**21

# Per-text size overhead for band keys. This also bounds the number of short texts in a slice.
_BAND_BYTES = 1024
_PAIR_BATCH_SIZE = 8192


def cluster_by_edit_distance(
    documents_df: DataFrame,
    embedding: Embedding = Embedding(),
    max_edit_share: float = MAX_EDIT_RATIO,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its cluster of verified matches.

    Rows are clustered by text only, and null text is treated as empty. Rows with a null id can connect other rows but
    never supply the ``class_id``. ``slice_bytes`` only affects how the work is partitioned.
    """
    text = sanitise_text(F.col("text"))
    texts_df = documents_df.select(
        "doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest")
    )
    fingerprint_cols = {
        "fingerprint": embedding.fingerprint(F.col("text")),
        "anchored": embedding.anchored_bands(F.col("text")),
    }
    fingerprints_df = keep(texts_df.withColumns(fingerprint_cols).drop("text"))
    with Scratch(documents_df.sparkSession) as scratch:
        deduplicated_df = fingerprints_df.groupBy("digest", *fingerprint_cols).agg(
            F.min("doc_id").alias("first")
        )
        nodes_df = scratch.keep(
            deduplicated_df.withColumn("node", F.monotonically_increasing_id())
        )
        bands = F.concat(
            embedding.bands(F.col("fingerprint"), max_edit_share), "anchored"
        )
        groups_df = _find_candidate_groups(nodes_df, bands, scratch)
        candidate_nodes_df = scratch.keep(
            nodes_df.drop("first", "anchored").join(groups_df, "node")
        )
        candidate_texts_df = semi_join(
            texts_df.drop("doc_id"), candidate_nodes_df.select("digest")
        ).dropDuplicates(["digest"])
        candidates_df = candidate_texts_df.join(
            candidate_nodes_df, "digest", "left"
        ).withColumn("bytes", F.octet_length("text") + _BAND_BYTES)
        components_df = _CandidateVerifier(
            embedding, max_edit_share, slice_bytes
        ).classes(scratch.keep(candidates_df), scratch)
        clustered_df = scratch.keep(
            _with_root(nodes_df.drop(*fingerprint_cols), components_df)
        )
        class_ids_df = scratch.keep(
            clustered_df.groupBy("root").agg(F.min("first").alias("class_id"))
        )
        class_lookup_df = keep(
            join_lookup(clustered_df, class_ids_df, "root", ["node"], "inner").select(
                "digest", "class_id"
            )
        )
    return join_lookup(
        fingerprints_df, class_lookup_df, "digest", ["doc_id"], "left"
    ).select("doc_id", "class_id")


class _CandidateVerifier(NamedTuple):
    """Verifies pairs within candidate groups, comparing each row with rows whose ``slice`` equals its ``partner``."""

    embedding: Embedding
    max_edit_share: float
    slice_bytes: int

    def classes(self, candidates_df: DataFrame, scratch: Scratch) -> DataFrame:
        """Return the connected components formed by verified matches among the candidates."""
        slice_counts_df = scratch.keep(
            candidates_df.groupBy("neighbourhood").agg(
                self._slices(F.sum("bytes")).alias("slices")
            )
        )
        sized_df = join_lookup(
            candidates_df, slice_counts_df, "neighbourhood", ["node"], "left"
        )
        components_df = connected_components(
            scratch.keep(self._links(_assign_self_join_slices(sized_df)))
        )
        is_large = F.col("slices") > 1
        if slice_counts_df.filter(is_large).isEmpty():
            return components_df
        tiled_df = self._outsiders_with_all(
            _with_root(sized_df.filter(is_large), components_df), scratch
        )
        return connected_components(
            components_df.union(scratch.keep(self._links(tiled_df)))
        )

    def _slices(self, size_bytes: Column) -> Column:
        return F.ceil(size_bytes / self.slice_bytes)

    def _outsiders_with_all(
        self, candidates_df: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Pair the rows outside each group's largest cluster with every slice of that group.

        The first ``outer`` slices hold those rows, and the remaining ``inner`` slices hold the largest cluster.
        """
        cluster_sizes_df = candidates_df.groupBy("neighbourhood", "root").agg(
            F.sum("bytes").alias("bytes")
        )
        layouts_df = cluster_sizes_df.groupBy("neighbourhood").agg(
            F.max_by("root", "bytes").alias("largest"),
            self._slices(F.max("bytes")).alias("inner"),
            self._slices(F.sum("bytes") - F.max("bytes")).alias("outer"),
        )
        inner = F.col("inner")
        outer = F.col("outer")
        node_hash = F.xxhash64("node")
        is_outside_largest = F.col("root") != F.col("largest")
        return (
            join_lookup(
                candidates_df,
                scratch.keep(layouts_df),
                "neighbourhood",
                ["node"],
                "left",
            )
            .filter(F.zeroifnull(outer) > 0)
            .withColumn(
                "slice",
                F.when(is_outside_largest, F.pmod(node_hash, outer)).otherwise(
                    outer + F.pmod(node_hash, inner)
                ),
            )
            .withColumn(
                "partner",
                F.explode(
                    F.sequence(
                        F.lit(0),
                        outer + F.when(is_outside_largest, inner).otherwise(0) - 1,
                    )
                ),
            )
        )

    def _links(self, sliced_df: DataFrame) -> DataFrame:
        """Return verified edges between cluster roots. Small tiles are packed into bundles of about one slice."""

        def verify_tiles(tiles: pa.Table) -> pa.Table:
            return self._verified_forest(tiles.sort_by("tile"))

        spark = sliced_df.sparkSession
        num_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            4 * spark.sparkContext.defaultParallelism,
        )
        num_bundles = num_partitions + (
            sliced_df.agg(self._slices(F.sum("bytes"))).first()[0] or 0
        )
        tile_id = F.xxhash64(
            "neighbourhood", F.least("slice", "partner"), F.greatest("slice", "partner")
        )
        tiled_df = sliced_df.select(
            tile_id.alias("tile"), "slice", "partner", "root", "fingerprint", "text"
        )
        bundled_df = tiled_df.withColumn(
            "bundle", F.pmod("tile", F.lit(num_bundles))
        ).repartition(num_partitions, "bundle")
        return bundled_df.groupBy("bundle").applyInArrow(
            verify_tiles, "node long, component long"
        )

    def _verified_forest(self, tiles: pa.Table) -> pa.Table:
        union_find = UnionFind(tiles["root"].to_numpy())
        edit_distances = EditDistances(tiles["text"].to_pylist())
        band_keys = self.embedding.band_keys(
            tiles["text"], tiles["fingerprint"], self.max_edit_share
        )
        for batch in _unconnected_candidate_batches(tiles, band_keys, union_find):
            for left_rows, right_rows in _batch_pairs_incrementally(batch, union_find):
                is_match = (
                    edit_distances.within_share(
                        left_rows, right_rows, self.max_edit_share
                    )
                    != OVER_LIMIT
                )
                union_find.unite(
                    union_find.nodes[left_rows[is_match]],
                    union_find.nodes[right_rows[is_match]],
                )
        return union_find.links("node", "component")


def _find_candidate_groups(
    nodes_df: DataFrame, bands: Column, scratch: Scratch
) -> DataFrame:
    """Return each ``node`` that shares a band with another, along with its candidate group id (``neighbourhood``)."""
    node_bands_df = scratch.keep(
        nodes_df.select("node", F.explode(bands).alias("band"))
    )
    buckets_df = node_bands_df.groupBy("band").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    shared_buckets_df = scratch.keep(buckets_df.filter(F.col("size") > 1).drop("size"))
    components_df = connected_components(
        join_lookup(node_bands_df, shared_buckets_df, "band", ["node"], "inner").select(
            "node", "leader"
        )
    )
    roots_df = components_df.withColumn("node", F.col("component")).distinct()
    return components_df.union(roots_df).toDF("node", "neighbourhood")


def _assign_self_join_slices(candidates_df: DataFrame) -> DataFrame:
    """Assign each candidate to one self-joined slice, or to two if its group spans multiple slices."""
    partitionings = F.sequence(F.lit(0), (F.col("slices") > 1).cast("int"))
    slice_id = F.col("way") * F.col("slices") + F.pmod(
        F.xxhash64("node", "way"), "slices"
    )
    return candidates_df.withColumn("way", F.explode(partitionings)).withColumns(
        {"root": F.col("node"), "slice": slice_id, "partner": slice_id}
    )


def _with_root(df: DataFrame, components_df: DataFrame) -> DataFrame:
    joined_df = join_lookup(
        df, components_df.toDF("node", "root"), "node", ["node"], "left"
    )
    return joined_df.withColumn("root", F.coalesce("root", "node"))


def _unconnected_candidate_batches(
    tiles: pa.Table, band_keys: list[np.ndarray], union_find: UnionFind
) -> Iterator[np.ndarray]:
    """Yield batches of row pairs from partner slices that share a band and are still unconnected when visited."""
    tile_ids, slice_ids, partner_ids = (
        tiles[name].to_numpy() for name in ("tile", "slice", "partner")
    )
    max_bands = max(map(len, band_keys))
    unique_keys, buckets = np.unique(
        [np.resize(row_keys, max_bands) for row_keys in band_keys], return_inverse=True
    )
    bucket_mask = np.zeros(len(unique_keys), bool)
    batch = []
    pair_count = 0
    for row, tile_end in enumerate(np.searchsorted(tile_ids, tile_ids, "right")):
        candidates = (
            row + 1 + np.flatnonzero(slice_ids[row + 1 : tile_end] == partner_ids[row])
        )
        candidates = candidates[
            union_find.roots[union_find.nodes[candidates]]
            != union_find.roots[union_find.nodes[row]]
        ]
        bucket_mask[buckets[row]] = True
        candidates = candidates[bucket_mask[buckets[candidates]].any(axis=1)]
        bucket_mask[buckets[row]] = False
        batch.append(np.array([np.full_like(candidates, row), candidates]))
        pair_count += len(candidates)
        if pair_count >= _PAIR_BATCH_SIZE or row == len(tile_ids) - 1:
            yield np.hstack(batch)
            batch, pair_count = [], 0


def _batch_pairs_incrementally(
    pairs: np.ndarray, union_find: UnionFind
) -> Iterator[np.ndarray]:
    """Yield unconnected pairs in rounds, starting with one per right-hand row and doubling until none remain.

    The first round is enough to connect a group of near-duplicates, so its remaining pairs need no verification.
    """
    pairs = pairs[:, np.argsort(pairs[1], kind="stable")]
    pairs_per_row = 1
    while pairs.size:
        in_batch = (
            np.arange(pairs.shape[1]) - np.searchsorted(pairs[1], pairs[1])
            < pairs_per_row
        )
        yield pairs[:, in_batch]
        roots = union_find.roots[union_find.nodes[pairs]]
        pairs = pairs[:, ~in_batch & (roots[0] != roots[1])]
        pairs_per_row = 2 * pairs_per_row
