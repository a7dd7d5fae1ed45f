"""Align the tokens of two tokenizers by byte offset and compute the document frequency of each aligned token pair.

A *group* ends wherever an A token and a B token end at the same byte. Two tokens whose bytes overlap are *linked*. An
id pair's *count* is the number of documents in which it is linked, and a link is *best* if its pair has the maximum
count for its A id.

The first pass aligns all texts, and each task writes its partial counts. The distinct pairs are indexed by a minimal
perfect hash, so counts are dense vectors without keys, summed by tree aggregation. The second pass aligns the texts
again and looks up every link by that hash, verifying its key. Neither texts nor links are shuffled, so frequent pairs
do not cause skew.

The number of pairs is bounded by the vocabulary sizes, not the corpus size, and is checked before any are collected.
Above ``max_pairs``, they are partitioned by A id into tables of that size, and the second pass runs once per table.

A text has no tokens if it is null, empty or not UTF-8, or if either tokenizer would change its bytes, as B does with a
literal "▁". Long texts are not truncated. Every row counts as a document, including duplicates and rows with a null id.
Columns other than ``doc_id`` and ``text`` are ignored, and empty input produces an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fraudloom.llm.perfect_hash import NOT_FOUND, PerfectHash
from fraudloom.llm.tokenizer_pairs import TOKEN_IDS_TYPE, TokenizerPair
from fraudloom.llm.tree_sums import tree_sum
from fraudloom.llm.udfs import iter_chunks
from fraudloom.operators.relational import union_by_name
from fraudloom.scratch import Scratch, keep

# A lookup table uses 18 bytes per pair, so this caps it at 72 MB per Python worker.
MAX_PAIRS = 4_000_000

LINK_TYPE = pa.struct(
    {
        "a_index": pa.int32(),
        "b_index": pa.int32(),
        "group": pa.int32(),
        "count": pa.int64(),
        "is_best": pa.bool_(),
    }
)

_ALIGNMENT_TYPE = pa.struct(
    {"a_ids": TOKEN_IDS_TYPE, "b_ids": TOKEN_IDS_TYPE, "links": pa.list_(LINK_TYPE)}
)
_COUNT_FIELDS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_SUMMARY_TYPE = pa.struct(
    {**dict.fromkeys(_COUNT_FIELDS, pa.int64()), "groups_sha256": pa.string()}
)

# Encode in large chunks to reuse words shared between texts, but align in small chunks to limit memory usage.
_ENCODING_CHUNK_BYTES = 2**24
_ALIGNMENT_CHUNK_BYTES = 2**21
_PARTIAL_COUNTS_PER_MERGE = 64


class Alignment(NamedTuple):
    """Flattened tokens and links for a batch of texts. Consecutive ``*_bounds`` offsets delimit each text.

    Links are in byte order and reference their tokens by index into ``a_ids`` and ``b_ids``.
    """

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_bounds: np.ndarray
    b_bounds: np.ndarray
    link_bounds: np.ndarray
    a_index: np.ndarray
    b_index: np.ndarray
    ends_group: np.ndarray

    def pairs(self) -> np.ndarray:
        """Pack each link's A id and B id into a single int64 key."""
        return (
            self.a_ids.astype(np.int64)[self.a_index] << 32 | self.b_ids[self.b_index]
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-link values for each text."""
        return np.diff(_prefix_sums(values)[self.link_bounds])

    def per_link(self, values: np.ndarray) -> np.ndarray:
        """Repeat each text's value once for each of its links."""
        return np.repeat(values, np.diff(self.link_bounds))


class PairCounts(NamedTuple):
    """Document counts for all pairs in a range of A ids, indexed by a perfect hash."""

    numbering: PerfectHash
    counts: np.ndarray
    is_best: np.ndarray

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's count and ``is_best`` flag, or 0 and False if the pair is not in this table."""
        codes, unique_pairs = pd.factorize(pairs)
        slots = self.numbering.find(unique_pairs)
        counts = np.zeros(len(unique_pairs), np.int64)
        is_best = np.zeros(len(unique_pairs), bool)
        found = slots != NOT_FOUND
        counts[found], is_best[found] = (
            self.counts[slots[found]],
            self.is_best[slots[found]],
        )
        return counts[codes], is_best[codes]


def align_documents(
    documents: DataFrame, tokenizers: TokenizerPair, max_pairs: int = MAX_PAIRS
) -> DataFrame:
    """Return each ``doc_id`` with its ``a_ids``, ``b_ids`` and ``links`` (``LINK_TYPE`` structs in byte order)."""

    def merge_results(acc: Column, update: Column) -> Column:
        return acc.withField(
            "links",
            F.zip_with(acc["links"], update["links"], lambda x, y: F.greatest(x, y)),
        )

    return _align_with_pair_counts(
        documents,
        tokenizers,
        max_pairs,
        _build_alignment_arrays,
        _ALIGNMENT_TYPE,
        merge_results,
    )


def summarise_alignments(
    documents: DataFrame, tokenizers: TokenizerPair, max_pairs: int = MAX_PAIRS
) -> DataFrame:
    """Summarise the alignments of ``align_documents`` within each task, so that tokens never leave the Python worker.

    Returns, for each ``doc_id``, the number of A tokens, B tokens, groups, links and best links, the ``count_sum`` over
    its links, and ``groups_sha256``, the digest of its groups' ids formatted as ``a1,a2|b1;a3|b2,b3`` ('' if no tokens).
    """
    vocab_size = max(len(tokenizers.a_bytes), len(tokenizers.b_bytes))
    id_strings = pa.array(
        [
            f"{token_id}{delimiter}"
            for token_id in range(vocab_size)
            for delimiter in ",|;"
        ]
    )

    def build_summary(
        aligned: Alignment, counts: np.ndarray, is_best: np.ndarray
    ) -> list:
        n_groups, n_best, count_sum = map(
            aligned.per_text, (aligned.ends_group, is_best, counts)
        )
        n_a, n_b, n_links = map(
            np.diff, (aligned.a_bounds, aligned.b_bounds, aligned.link_bounds)
        )
        return [
            n_a,
            n_b,
            n_groups,
            n_links,
            n_best,
            count_sum,
            _compute_group_digests(aligned, id_strings),
        ]

    def merge_results(acc: Column, update: Column) -> Column:
        with_best = acc.withField("n_best", acc["n_best"] + update["n_best"])
        return with_best.withField("count_sum", acc["count_sum"] + update["count_sum"])

    return _align_with_pair_counts(
        documents, tokenizers, max_pairs, build_summary, _SUMMARY_TYPE, merge_results
    )


def build_translation_table(
    documents: DataFrame, tokenizers: TokenizerPair, max_pairs: int = MAX_PAIRS
) -> DataFrame:
    """Return every linked (``a_id``, ``b_id``) pair with its ``count``, ``is_best`` and ``share`` of its A id's total.

    The shares are the weights for mapping embeddings or logits from one vocabulary to the other. Only the first pass
    is required.
    """

    def materialise_table(table: PairCounts) -> DataFrame:
        a_ids, b_ids = (
            ids.astype(np.int32) for ids in np.divmod(table.numbering.keys, 2**32)
        )
        share = table.counts / np.bincount(a_ids, table.counts)[a_ids]
        columns = {
            "a_id": a_ids,
            "b_id": b_ids,
            "count": table.counts,
            "is_best": table.is_best,
            "share": share,
        }
        return keep(documents.sparkSession.createDataFrame(pa.table(columns)))

    return union_by_name(
        map(materialise_table, count_pairs(documents, tokenizers, max_pairs))
    )


def count_pairs(
    documents: DataFrame, tokenizers: TokenizerPair, max_pairs: int = MAX_PAIRS
) -> Iterator[PairCounts]:
    """Run the first pass and yield count tables, each with at most ``max_pairs`` pairs or the pairs of a single A id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for aligned in _iter_alignments(
            (batch["text"] for batch in batches), tokenizers
        ):
            partial_counts.append(_count_documents_per_pair(aligned))
            if len(partial_counts) == _PARTIAL_COUNTS_PER_MERGE:
                yield from _merge_pair_counts(partial_counts)
                partial_counts = []
        yield from _merge_pair_counts(partial_counts)

    texts = documents.select(F.try_validate_utf8("text").alias("text"))
    with Scratch(documents.sparkSession) as scratch:
        partition_counts = scratch.keep(
            texts.mapInArrow(count_partition, "pair long, documents long")
        )
        distinct_pairs = scratch.keep(partition_counts.select("pair").distinct())
        for in_range in _build_range_filters(distinct_pairs, max_pairs):
            yield _pair_counts(
                PerfectHash.of(
                    distinct_pairs.where(in_range).toArrow()["pair"].to_numpy()
                ),
                partition_counts.where(in_range),
            )


def _build_range_filters(distinct_pairs: DataFrame, max_pairs: int) -> list[Column]:
    """Build filters that range-partition the pairs by A id. Always returns at least one filter."""
    starts, range_size = [0], 0
    for a_id, n_pairs in sorted(
        distinct_pairs.groupBy(F.shiftright("pair", 32)).count().collect()
    ):
        if range_size and range_size + n_pairs > max_pairs:
            starts.append(a_id << 32)
            range_size = 0
        range_size += n_pairs
    return [
        F.col("pair").between(start, end - 1)
        for start, end in zip(starts, [*starts[1:], 2**63], strict=True)
    ]


def _pair_counts(perfect_hash: PerfectHash, partition_counts: DataFrame) -> PairCounts:
    def accumulate_batch(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        slots = perfect_hash.find(batch["pair"].to_numpy())
        if (slots == NOT_FOUND).any():
            raise KeyError("a counted pair is not among the distinct pairs")
        np.add.at(counts, slots, batch["documents"].to_numpy())

    counts = tree_sum(
        partition_counts, accumulate_batch, perfect_hash.keys.shape, np.int64
    )
    a_ids = perfect_hash.keys >> 32
    max_counts = np.zeros(a_ids.max(initial=0) + 1, np.int64)
    np.maximum.at(max_counts, a_ids, counts)
    return PairCounts(perfect_hash, counts, counts == max_counts[a_ids])


def _align_with_pair_counts(
    documents: DataFrame,
    tokenizers: TokenizerPair,
    max_pairs: int,
    build_fields: Callable[[Alignment, np.ndarray, np.ndarray], list],
    result_type: pa.StructType,
    merge_results: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute each text's result per count table with ``build_fields``, then combine them with ``merge_results``."""

    def build_result_column(table: PairCounts) -> Column:
        def align_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for aligned in _iter_alignments(batches, tokenizers):
                yield _to_struct_array(
                    build_fields(aligned, *table.look_up(aligned.pairs())), result_type
                )

        return F.arrow_udf(align_batches, from_arrow_type(result_type))(
            F.try_validate_utf8("text")
        )

    tables = count_pairs(documents, tokenizers, max_pairs)
    results = documents.select(
        "doc_id", "text", build_result_column(next(tables)).alias("result")
    )
    for table in tables:
        results = keep(results).withColumn("more", build_result_column(table))
        results = results.select(
            "doc_id",
            "text",
            merge_results(F.col("result"), F.col("more")).alias("result"),
        )
    return results.select("doc_id", "result.*")


def _iter_alignments(
    batches: Iterator[pa.Array], tokenizers: TokenizerPair
) -> Iterator[Alignment]:
    token_lengths = [
        pc.binary_length(tokens).to_numpy()
        for tokens in (tokenizers.a_bytes, tokenizers.b_bytes)
    ]
    for batch in batches:
        for (texts,) in iter_chunks([batch], _ENCODING_CHUNK_BYTES):
            for a_ids, b_ids in iter_chunks(
                tokenizers.encode(texts), _ALIGNMENT_CHUNK_BYTES
            ):
                yield _align(a_ids, b_ids, *token_lengths)


def _align(
    a_lists: pa.Array, b_lists: pa.Array, a_lengths: np.ndarray, b_lengths: np.ndarray
) -> Alignment:
    """Align tokens by byte offset. Exactly one link ends at each offset where an A or B token ends."""
    a_ids = a_lists.flatten().to_numpy()
    b_ids = b_lists.flatten().to_numpy()
    a_bounds, b_bounds = (
        _prefix_sums(lists.value_lengths().to_numpy()) for lists in (a_lists, b_lists)
    )
    a_offsets = _prefix_sums(a_lengths[a_ids])
    b_offsets = _prefix_sums(b_lengths[b_ids])
    is_a_end, is_b_end = np.zeros((2, a_offsets[-1] + 1), bool)
    is_a_end[a_offsets[1:]] = is_b_end[b_offsets[1:]] = True
    end_offsets = np.flatnonzero(is_a_end | is_b_end)
    is_a_end = is_a_end[end_offsets]
    is_b_end = is_b_end[end_offsets]
    link_bounds = np.searchsorted(end_offsets, a_offsets[a_bounds], side="right")
    indices = _prefix_sums(is_a_end)[:-1], _prefix_sums(is_b_end)[:-1]
    return Alignment(
        a_ids, b_ids, a_bounds, b_bounds, link_bounds, *indices, is_a_end & is_b_end
    )


def _count_documents_per_pair(aligned: Alignment) -> pa.Table:
    codes, pairs = pd.factorize(aligned.pairs())
    doc_pair_keys = np.sort(
        aligned.per_link(np.arange(len(aligned.link_bounds) - 1) << 32) | codes
    )
    deduplicated_codes = (
        doc_pair_keys[np.diff(doc_pair_keys, prepend=-1) != 0] & 2**32 - 1
    )
    return pa.table(
        {
            "pair": pairs,
            "documents": np.bincount(deduplicated_codes, minlength=len(pairs)),
        }
    )


def _merge_pair_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
    if not partial_counts:
        return []
    sums = (
        pa.concat_tables(partial_counts)
        .group_by("pair", use_threads=False)
        .aggregate([("documents", "sum")])
    )
    return (
        sums.select(["pair", "documents_sum"])
        .rename_columns(["pair", "documents"])
        .sort_by("pair")
        .to_batches()
    )


def _build_alignment_arrays(
    aligned: Alignment, counts: np.ndarray, is_best: np.ndarray
) -> list[pa.Array]:
    group_indices = _prefix_sums(aligned.ends_group)
    local_indices = [
        aligned.a_index - aligned.per_link(aligned.a_bounds[:-1]),
        aligned.b_index - aligned.per_link(aligned.b_bounds[:-1]),
        group_indices[:-1] - aligned.per_link(group_indices[aligned.link_bounds[:-1]]),
    ]
    list_columns = (
        (aligned.a_bounds, aligned.a_ids),
        (aligned.b_bounds, aligned.b_ids),
        (
            aligned.link_bounds,
            _to_struct_array([*local_indices, counts, is_best], LINK_TYPE),
        ),
    )
    return [
        pa.ListArray.from_arrays(bounds.astype(np.int32), values)
        for bounds, values in list_columns
    ]


def _compute_group_digests(aligned: Alignment, id_strings: pa.Array) -> list[str]:
    """Hash each text's serialised groups. ``id_strings`` has three entries per id, ending in ",", "|" and ";"."""
    a_last = aligned.a_index[aligned.ends_group]
    b_last = aligned.b_index[aligned.ends_group]
    run_lengths = np.column_stack(
        [np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)]
    ).ravel()
    is_a = np.repeat(np.tile([True, False], len(a_last)), run_lengths)
    a_codes = 3 * aligned.a_ids
    b_codes = 3 * aligned.b_ids
    codes = np.empty(len(is_a), np.int32)
    a_codes[a_last] += 1
    b_codes[b_last] += 2
    codes[np.flatnonzero(is_a)], codes[np.flatnonzero(~is_a)] = a_codes, b_codes
    _, offsets, data = id_strings.take(codes).buffers()
    text_offsets = np.frombuffer(offsets, np.int32)[
        aligned.a_bounds + aligned.b_bounds
    ].tolist()
    spans = zip(text_offsets, text_offsets[1:])
    return [
        hashlib.sha256(data[start : end - 1]).hexdigest() if start < end else ""
        for start, end in spans
    ]


def _to_struct_array(fields: list, struct_type: pa.StructType) -> pa.Array:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(fields, struct_type, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(struct_type))


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums, followed by the total."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums
