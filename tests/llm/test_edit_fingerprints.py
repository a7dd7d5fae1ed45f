import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudloom.llm.edit_classes import cluster_by_edit_distance
from fraudloom.llm.edit_distance import OVER_LIMIT, EditDistances
from fraudloom.llm.edit_fingerprints import (
    NUM_ANCHORS,
    SAMPLES_PER_WALK,
    NUM_WALKS,
    Embedding,
    random_advance_table,
)
from fraudloom.llm.starters.prose import generate_word
from tests.compare import records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document_table,
    make_documents_df,
    collect_in_id_order,
    prose,
    with_conflicting_columns,
)


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    """Corrupt the text with random character insertions, substitutions and deletions."""
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        inserted, num_removed = rng.choice((("#", 0), ("#", 1), ("", 1)))
        text = text[:position] + inserted + text[position + num_removed :]
    return text


def replace_random_words(text: str, fraction: float, rng: Random) -> str:
    """Replace the given fraction of words with synthetic words."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), round(fraction * len(words))):
        words[index] = generate_word(rng)
    return " ".join(words)


def reference_fingerprint(text: str) -> bytes:
    advance_table = random_advance_table(0)
    stride = 1
    samples = []
    while stride * SAMPLES_PER_WALK < 2 * len(text):
        stride *= 2
    period = advance_table.shape[1]
    for walk in range(NUM_WALKS):
        position, symbols = 0, []
        for step in range(stride * SAMPLES_PER_WALK):
            symbols.append(ord(text[position]) % 255 + 1 if position < len(text) else 0)
            position += int(
                advance_table[symbols[-1], (walk * period // NUM_WALKS + step) % period]
            )
        samples += symbols[::stride]
    return len(text).to_bytes(4) + bytes(samples)


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(n, 1 + n) for n in range(8)),
        "b" * 32,
        "b" * 33,
        "c" * 128,
        prose(9, 400),
    ]
    fingerprints_df = (
        make_documents_df(spark, texts)
        .repartition(3)
        .withColumn("print", Embedding().fingerprint(F.col("text")))
    )
    without_anchors = [
        fingerprint[:-NUM_ANCHORS]
        for fingerprint in collect_in_id_order(fingerprints_df, "print")
    ]
    assert without_anchors == [reference_fingerprint(text or "") for text in texts]


@pytest.mark.parametrize("alphabet", ["ab😀", "ab漢", "abé", "a\0", "a"])
def test_bounded_distance_matches_spark_levenshtein(spark, alphabet):
    rng = Random(0)
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for max_length in [30] * 400 + [900] * 20
    ]
    pairs = [
        (text, apply_random_edits(text, rng.randint(0, 6), rng)) for text in texts
    ] + list(zip(texts, texts[1:]))
    distances_df = spark.createDataFrame(pairs, "one string, other string").select(
        "*", F.levenshtein("one", "other")
    )
    left_texts, right_texts, distances = zip(*distances_df.collect())
    calculator = EditDistances([*left_texts, *right_texts])
    indices = np.arange(len(pairs))
    for limits in ([0], [3], [40], range(13)):
        limits = np.resize(limits, len(pairs))
        expected = np.where(distances <= limits, distances, OVER_LIMIT).tolist()
        assert (
            calculator.within(indices, indices + len(pairs), limits).tolist()
            == expected
        )
        assert [
            calculator.within(idx, idx + len(pairs), limits[idx]).item()
            for idx in indices[:, None]
        ] == expected


def test_large_distances_are_exact_at_limit_boundary(spark):
    rng = Random(5)
    texts = [prose(n) + "é漢" * (n % 2) for n in range(20)]
    pairs = [
        (text, other)
        for text in texts
        for other in (apply_random_edits(text, 150, rng), text[:-90], texts[0], "")
    ]
    distances_df = spark.createDataFrame(pairs, "one string, other string").select(
        "*", F.levenshtein("one", "other")
    )
    left_texts, right_texts, distances = zip(*distances_df.collect())
    calculator = EditDistances([*left_texts, *right_texts])
    indices = np.arange(len(pairs))
    limits = np.array(distances)
    assert calculator.within(indices, indices + len(pairs), limits).tolist() == list(
        distances
    )
    assert set(calculator.within(indices, indices + len(pairs), limits - 1)) == {
        OVER_LIMIT
    }


def test_chunked_verification_of_long_texts_accepts_same_pairs_as_exact_distance(
    monkeypatch,
):
    text, rng = prose(1, 8000)[:1_000_000], Random(6)
    [distance] = EditDistances(
        [text, replace_random_words(text, 0.1, rng)]
    ).within_share(np.array([0]), np.array([1]), 0.2)
    assert 10_000 < distance < 150_000
    monkeypatch.setattr("fraudloom.llm.edit_distance._LONG_TEXT", 10_000)
    prefix = text[:20_000]
    reordered = prefix[:1000] + prefix[2000:3000] + prefix[1000:2000] + prefix[3000:]
    calculator = EditDistances(
        [
            prefix,
            apply_random_edits(prefix, 300, rng),
            reordered,
            prefix[:10_000] + text[-10_000:],
        ]
    )
    pairs = np.zeros(3, int), np.arange(1, 4)
    for max_edit_share in (0.02, 0.09):
        exact = calculator.within(*pairs, np.full(3, int(max_edit_share * 20_000)))
        actual = calculator.within_share(*pairs, max_edit_share)
        assert (actual == OVER_LIMIT).tolist() == (exact == OVER_LIMIT).tolist() and (
            actual >= exact
        ).all()


def test_similarity_decreases_with_edits_and_only_similar_pairs_are_verified(spark):
    text = prose(1, 20)[:2048]
    unrelated = prose(2, 20)[:2048]
    pairs = [
        (text, text),
        (text, text + "x"),
        (text, text[:1024] + unrelated[:1024]),
        (text, unrelated),
        (None, ""),
    ]
    embedding = Embedding()
    operands = [
        (F.col(name), embedding.fingerprint(F.col(name))) for name in ("one", "other")
    ]
    comparisons_df = spark.createDataFrame(pairs, "one string, other string").select(
        F.inline(embedding.compare(*operands))
    )
    identical, appended, half_shared, different, empty = comparisons_df.collect()
    assert identical == empty == (1.0, True, 0)
    assert appended.likeness > 0.9 and appended.distance == 1
    assert 0.4 < half_shared.likeness < 0.7 and half_shared.distance is None
    assert different.likeness < 0.25 and not different.is_candidate


def test_clusters_near_duplicates_without_false_positives(spark):
    rng = Random(1)
    originals = [prose(n, 10) for n in range(100)]
    large_cluster = [apply_random_edits(originals[0], 1, rng) for _ in range(100)]
    texts = [
        *originals,
        *(apply_random_edits(text, rng.randint(1, 10), rng) for text in originals),
        *large_cluster,
    ]
    cluster_ids = collect_in_id_order(
        cluster_by_edit_distance(make_documents_df(spark, texts)), "class_id"
    )
    assert cluster_ids[:100] == list(range(100)) and cluster_ids[200:] == [0] * 100
    assert all(
        cluster_id in (doc_id, doc_id + 100)
        for doc_id, cluster_id in enumerate(cluster_ids[100:200])
    )
    assert sum(cluster_id < 100 for cluster_id in cluster_ids[100:200]) >= 95


def test_detects_near_duplicates_with_added_header_or_replaced_words_at_any_length(
    spark,
):
    rng = Random(3)
    originals = [
        prose(n, 600)[:length]
        for n, length in enumerate([1500, 5000, 20_000, 60_000] * 5)
    ]
    with_headers = [
        prose(100 + n, 20)[: len(text) * 3 // 200] + text
        for n, text in enumerate(originals)
    ]
    texts = [
        *originals,
        *with_headers,
        *(replace_random_words(text, 0.01, rng) for text in originals),
    ]
    assert (
        collect_in_id_order(
            cluster_by_edit_distance(make_documents_df(spark, texts)), "class_id"
        )
        == list(range(20)) * 3
    )
    embedding = Embedding()
    pairs = [*zip(originals, with_headers), *zip(originals, originals[4:])]
    operands = [
        (F.col(name), embedding.fingerprint(F.col(name))) for name in ("one", "other")
    ]
    comparisons_df = spark.createDataFrame(pairs, "one string, other string").select(
        F.inline(embedding.compare(*operands))
    )
    comparisons = comparisons_df.collect()
    assert [row.distance for row in comparisons[:20]] == [
        len(right) - len(left) for left, right in pairs[:20]
    ]
    assert (
        min(row.likeness for row in comparisons[:20]) > 0.85
        and max(row.likeness for row in comparisons[20:]) < 0.35
    )


def test_default_settings_cluster_texts_with_replaced_words_or_appended_passage(spark):
    rng = Random(4)
    originals = [prose(n, 30)[:1800] for n in range(10)]
    extended = [text + prose(100 + n)[:250] for n, text in enumerate(originals)]
    half_shared = [
        text[:900] + prose(200 + n, 20)[:900] for n, text in enumerate(originals)
    ]
    texts = [
        *originals,
        *extended,
        *(replace_random_words(text, 0.04, rng) for text in originals),
        *half_shared,
    ]
    cluster_ids = collect_in_id_order(
        cluster_by_edit_distance(make_documents_df(spark, texts)), "class_id"
    )
    assert cluster_ids == list(range(10)) * 3 + list(range(30, 40))


def test_adds_bands_for_next_stride_when_within_edit_limit(spark):
    embedding = Embedding()
    documents_df = make_documents_df(
        spark, [prose(0, 30)[:length] for length in (1600, 1700, 2040)]
    )
    for max_edit_share, expected_sizes in (
        (0.2, [64, 128, 128]),
        (0.02, [64, 64, 128]),
    ):
        bands = embedding.bands(embedding.fingerprint(F.col("text")), max_edit_share)
        assert (
            collect_in_id_order(documents_df.withColumn("size", F.size(bands)), "size")
            == expected_sizes
        )


def test_clusters_pair_when_first_document_in_bucket_does_not_match(skewed_spark):
    text = prose(3, 20)[:1500]
    rows = [
        (1, text + "z" * 12, "a"),
        (2, text, "a"),
        (3, text + "!", "a"),
        (4, None, "a"),
        *[(5, "", None)] * 2,
    ]
    documents_df = with_conflicting_columns(
        skewed_spark.createDataFrame(document_table([*rows, (None, text, "a")]))
    )
    clusters_df = cluster_by_edit_distance(documents_df, max_edit_share=0.002)
    assert records(clusters_df.orderBy("doc_id")) == [
        (None, 2),
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 4),
        (5, 4),
        (5, 4),
    ]


def test_sliced_clustering_matches_verifying_all_candidate_pairs(skewed_spark):
    rng = Random(2)
    embedding = Embedding()
    loose_base = prose(4)[:300]
    tight_base = prose(5)[:300]
    loose_variants = [
        apply_random_edits(loose_base, rng.randint(2, 7), rng) for _ in range(120)
    ]
    texts = [
        *loose_variants,
        *(apply_random_edits(tight_base, 1, rng) for _ in range(40)),
        *EDGE_CASE_TEXTS,
        *[loose_variants[7]] * 90,
    ]
    documents_df = make_documents_df(skewed_spark, texts)
    full_text_bands = embedding.bands(embedding.fingerprint(F.col("text")), 0.02)
    band_keys = F.concat(full_text_bands, embedding.anchored_bands(F.col("text")))
    bands = collect_in_id_order(documents_df.withColumn("bands", band_keys), "bands")
    candidates = np.array(
        [
            (a, b)
            for a, b in combinations(range(len(texts)), 2)
            if set(bands[a]) & set(bands[b])
        ]
    )
    distances = EditDistances([text or "" for text in texts]).within_share(
        *candidates.T, 0.02
    )
    expected = np.arange(len(texts))
    for pair in candidates[distances != OVER_LIMIT]:
        expected[expected == expected[pair].max()] = expected[pair].min()
    assert 20 < len(set(expected[:120])) < 100
    clusters_df = cluster_by_edit_distance(
        documents_df, max_edit_share=0.02, slice_bytes=12_000
    )
    assert collect_in_id_order(clusters_df, "class_id") == expected.tolist()


@pytest.mark.parametrize("share", [0.02, 0.05, 0.1, 0.2])
def test_bands_tuned_for_random_edits_reach_90_percent_recall_across_lengths(
    spark, share
):
    rng = Random(7)
    embedding = Embedding().finding(share)
    originals = [
        prose(n, 120)[:length] for n, length in enumerate([400, 2000, 8000] * 50)
    ]
    pairs = [
        (text, apply_random_edits(text, int(share * len(text)), rng))
        for text in originals
    ]
    bands = (embedding.anchored_bands(F.col(name)) for name in ("one", "other"))
    candidates_df = spark.createDataFrame(pairs, "one string, other string").filter(
        F.arrays_overlap(*bands)
    )
    assert embedding.anchors_per_band > 0 and candidates_df.count() >= 0.9 * len(pairs)


def test_exact_search_matches_brute_force_clustering(spark):
    originals = [prose(n)[:200] for n in range(8)]
    # Corrupt characters at regular intervals so that no anchor remains intact.
    corrupted = [
        re.sub(f"(?s)(.{{{step}}}).", r"\1#", text)
        for text in originals
        for step in (3, 5)
    ]
    documents_df = make_documents_df(
        spark, [*originals, *corrupted, *EDGE_CASE_TEXTS]
    ).fillna({"text": ""})
    pairs = [
        (*left, *right)
        for left, right in combinations(records(documents_df, "doc_id", "text"), 2)
    ]
    pairs_df = spark.createDataFrame(pairs, "a long, one string, b long, other string")
    matches_df = pairs_df.filter(
        "levenshtein(one, other) <= 0.2 * greatest(length(one), length(other))"
    )
    expected = np.arange(documents_df.count())
    for pair in map(list, records(matches_df, "a", "b")):
        expected[expected == expected[pair].max()] = expected[pair].min()
    assert expected[9:24:2].tolist() == list(range(8))
    clusters_df = cluster_by_edit_distance(
        documents_df, Embedding().finding(0.2, recall=1), slice_bytes=12_000
    )
    assert collect_in_id_order(clusters_df, "class_id") == expected.tolist()


def test_cluster_needs_one_verification_per_near_duplicate(spark, monkeypatch):
    rng = Random(8)
    text = prose(0, 20)
    verification_count = spark.sparkContext.accumulator(0)
    original_within_share = EditDistances.within_share

    def count_verifications(self, left_indices, right_indices, max_edit_share):
        verification_count.add(len(left_indices))
        return original_within_share(self, left_indices, right_indices, max_edit_share)

    monkeypatch.setattr(EditDistances, "within_share", count_verifications)
    clusters_df = cluster_by_edit_distance(
        make_documents_df(spark, [apply_random_edits(text, 2, rng) for _ in range(40)])
    )
    assert (
        set(collect_in_id_order(clusters_df, "class_id")) == {0}
        and verification_count.value == 39
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_edit_distance(make_documents_df(spark, [])).isEmpty()
