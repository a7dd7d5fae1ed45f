import itertools
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fraudloom.llm import pigeonhole, queries, simhash
from tests.compare import records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document_table,
    collect_in_id_order,
    prose,
    store,
    with_conflicting_columns,
)
from tests.shuffles import count_shuffled_rows, collect_shuffle_metrics


def shingles(text: str | None) -> list[str]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]


def brute_force_components(fingerprints: list[int], max_distance: int) -> list[int]:
    components = {}
    for root in range(len(fingerprints)):
        queue = [root]
        for node in queue:
            if node not in components:
                components[node] = root
                current = fingerprints[node]
                queue += (
                    n
                    for n, other in enumerate(fingerprints)
                    if (current ^ other).bit_count() <= max_distance
                )
    return [components[node] for node in range(len(fingerprints))]


def make_edge_case_fingerprints(max_distance: int) -> list[int]:
    """Generate pairs at and just beyond `max_distance`, a chain, duplicates, and a cluster sharing 40 bits."""
    rng = Random(max_distance)

    def flip_bits(value: int, distance: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), distance))

    values = [rng.getrandbits(64) for _ in range(200)]
    values += [
        flip_bits(value, max_distance + index % 2) for index, value in enumerate(values)
    ]
    values += itertools.accumulate(
        range(12), lambda value, _: flip_bits(value, max_distance), initial=values[0]
    )
    values += (
        [values[1] ^ rng.getrandbits(24) for _ in range(400)]
        + [0] * 100
        + [2**64 - 1, 2**63]
    )
    rng.shuffle(values)
    return values


def test_fingerprints_and_groups_match_reference(spark, tmp_path):
    long_text = prose(1, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper(),
        long_text + " end",
        prose(2),
        "a b c d e",
        "a b " * 70_000,
    ]
    hashes = {doc_id: [] for doc_id in range(len(texts))}
    shingle_rows = [
        (doc_id, shingle)
        for doc_id, text in enumerate(texts)
        for shingle in shingles(text)
    ]
    for doc_id, value in records(
        spark.createDataFrame(shingle_rows).select("_1", F.xxhash64("_2"))
    ):
        hashes[doc_id].append(value)
    expected = [
        sum(
            int(2 * (np.array(doc_hashes, np.int64) >> bit & 1).sum() > len(doc_hashes))
            << bit
            for bit in range(64)
        )
        for doc_hashes in hashes.values()
    ]
    data_dir = store(
        tmp_path,
        "documents",
        document_table((n, text, None) for n, text in enumerate(texts)),
    )
    groups_df = queries.simhash_groups(spark, data_dir)
    assert collect_in_id_order(groups_df, "fingerprint") == [
        f"{value:016x}" for value in expected
    ]
    components = collect_in_id_order(groups_df, "component_id")
    assert components == brute_force_components(expected, 4)
    assert components[:3] == [0] * 3 and components[9:12] == [9] * 3


@pytest.mark.parametrize(
    ("session", "max_distance", "max_slice_rows"),
    [("spark", 0, 1000), ("spark", 7, 1000), ("skewed_spark", 4, 25)],
)
def test_groups_match_brute_force_components(
    request, session, max_distance, max_slice_rows
):
    values = make_edge_case_fingerprints(max_distance)
    table = pa.table(
        {
            "doc_id": range(len(values)),
            "fingerprint": np.array(values, np.uint64).view(np.int64),
        }
    )
    df = request.getfixturevalue(session).createDataFrame(table)
    groups_df = simhash.group_fingerprints(df, max_distance, max_slice_rows)
    assert collect_in_id_order(groups_df, "component_id") == brute_force_components(
        values, max_distance
    )


def test_thresholds_minimise_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 6, 50)).cumsum(axis=1) ** 2
    thresholds, total_costs = pigeonhole.allocate_thresholds(list(costs))
    allocations = [
        allocation
        for allocation in itertools.product(range(6), repeat=3)
        if sum(allocation) == 5
    ]
    assert (thresholds.sum(axis=0) == 4 - 3 + 1).all()
    for row in range(50):
        min_cost = min(
            costs[range(3), allocation, row].sum() for allocation in allocations
        )
        assert (
            costs[range(3), thresholds[:, row] + 1, row].sum()
            == pytest.approx(min_cost)
            == total_costs[row]
        )


def test_threshold_allocation_skips_partition_with_hot_bucket():
    uniform = np.full(256, 10.0)
    skewed = np.full(256, 10.0)
    skewed[7] = 1e6
    costs = [
        pigeonhole.estimate_probe_costs(histogram, 8, 4)[:, [7]]
        for histogram in (uniform, skewed, uniform, uniform)
    ]
    thresholds, _ = pigeonhole.allocate_thresholds(costs)
    assert thresholds[1].item() == -1 and sorted(thresholds.ravel()) == [-1, 0, 1, 1]


def test_correlated_bits_share_a_partition():
    correlations = np.eye(64)
    correlations[1::4, 1::4] = 0.9
    partitions = pigeonhole.partition_bits(correlations, 4)
    assert sorted(partitions[0]) == list(range(1, 64, 4))
    assert sorted(itertools.chain(*partitions)) == list(range(64))


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [
        (5, prose(1), "a"),
        (3, prose(1), None),
        *[(7, prose(2), "a")] * 2,
        (None, prose(3), "a"),
        (8, None, "a"),
    ]
    corpus = with_conflicting_columns(
        spark.createDataFrame(document_table([*rows, (9, "", "a")]))
    )
    deduplicated_df = simhash.drop_near_duplicates(corpus)
    assert deduplicated_df.columns == corpus.columns
    assert records(deduplicated_df.orderBy("doc_id"), "doc_id", "fingerprint") == [
        (doc_id, "mine") for doc_id in (None, 3, 7, 8)
    ]


def test_retained_texts_are_not_shuffled_when_many_duplicates_are_dropped(
    sifting_spark, tmp_path
):
    unique_rows = [(None, prose(200), "a"), *((n, prose(n), "a") for n in range(200))]
    duplicate_rows = [(1000 + n, prose(n), "a") for n in range(30)]
    data_dir = store(
        tmp_path, "documents", document_table(unique_rows + duplicate_rows)
    )
    deduplicated_df = simhash.drop_near_duplicates(
        with_conflicting_columns(
            queries.read_table(sifting_spark, data_dir, "documents")
        )
    )
    assert Counter(records(deduplicated_df, "doc_id", "text", "source")) == Counter(
        unique_rows
    )
    assert (
        count_shuffled_rows("text", collect_shuffle_metrics(deduplicated_df))
        <= len(duplicate_rows) + 5
    )


def test_empty_corpus_returns_no_groups(spark, tmp_path):
    assert queries.simhash_groups(
        spark, store(tmp_path, "documents", document_table([]))
    ).isEmpty()
