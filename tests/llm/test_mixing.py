import re
from collections import Counter
from random import Random

import pytest

from fraudloom.llm import mixing, queries
from tests.compare import records
from tests.llm.corpus import document_table, store, with_conflicting_columns
from tests.shuffles import collect_shuffle_metrics

SOURCE_DOC_COUNTS = {"hot": 150, "Z": 30, "a": 2, "é": 40, "": 25, "😀": 10, None: 30}


def corpus_rows() -> list[tuple]:
    rng = Random(0)
    sources = [
        source for source, count in SOURCE_DOC_COUNTS.items() for _ in range(count)
    ]
    rows = [
        (n, "wo rd\t" * rng.randint(1, 40), source) for n, source in enumerate(sources)
    ]
    return [
        *rows,
        (-1, None, "silent"),
        (-2, " \n", "hot"),
        (-3, "long " * 3000, "hot"),
    ]


def reference_mixing_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sources)}
    targets = {}
    while True:
        rate = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * rate > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * rate for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_sampled_word_counts_match_source_targets(any_spark, tmp_path):
    rows = corpus_rows()
    usage = queries.source_mix(
        any_spark, store(tmp_path, "documents", document_table(rows))
    ).collect()
    assert {row.doc_id: row.size for row in usage} == {
        n: len((text or "").encode().split()) for n, text, _ in rows
    }
    sizes, sampled_words = Counter(), Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = reference_mixing_targets(sizes)
    assert targets["a"] == 3 * sizes["a"] and targets["hot"] < sizes["hot"]
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled_words[row.source] - row.target) <= 0.5
        full_epochs = sampled_words[row.source] // max(row.source_size, 1)
        assert full_epochs * row.size <= row.taken <= min(full_epochs + 1, 3) * row.size


def test_slots_follow_van_der_corput_sequence_regardless_of_partitioning(spark):
    corpus = spark.createDataFrame(document_table(corpus_rows()))
    plans = [
        mixing.plan_mix(
            corpus.repartition(n), mixing.cyclic_weights(1, 2, 3), block_words=16
        )
        for n in (1, 7)
    ]
    pieces, repartitioned_pieces = (
        plan.pieces.orderBy("slot", "position").collect() for plan in plans
    )
    assert pieces == repartitioned_pieces
    first_slots = {piece.doc_id: piece.slot for piece in reversed(pieces)}
    assert all(
        row.first_slot == first_slots.get(row.doc_id)
        for row in plans[0].usage.collect()
    )
    slot_sizes = Counter()
    for piece in pieces:
        assert piece.position == slot_sizes[piece.slot, piece.source]
        slot_sizes[piece.slot, piece.source] += piece.words
    assert [slot for slot, _ in slot_sizes] == list(range(len(slot_sizes)))
    schedule = [source for _, source in slot_sizes]
    last_slots = {source: slot for slot, source in slot_sizes}
    assert all(
        words == 16
        for (slot, source), words in slot_sizes.items()
        if slot != last_slots[source]
    )

    sorted_sources = sorted(schedule, key=lambda source: (source is not None, source))
    bits = (len(sorted_sources) - 1).bit_length()
    bit_reversed_indices = [int(f"{step:0{bits}b}"[::-1], 2) for step in range(2**bits)]
    assert schedule == [
        sorted_sources[index]
        for index in bit_reversed_indices
        if index < len(sorted_sources)
    ]


def test_samples_whole_documents_in_slot_order_without_python_udfs(
    spark, tmp_path, capsys
):
    data_dir = store(tmp_path, "documents", document_table(corpus_rows()))
    corpus = with_conflicting_columns(queries.read_table(spark, data_dir, "documents"))
    mix = mixing.plan_mix(
        corpus, mixing.named_weights({"hot": 1, None: 3}), share=0.2, block_words=64
    )
    first_pieces_df = mix.pieces.where("first_word = 0 AND mostly_taken").orderBy(
        "slot", "position"
    )
    mixed_df = mixing.sample_in_training_order(corpus, mix)
    assert mixed_df.columns == corpus.columns
    assert records(mixed_df, "doc_id") == records(first_pieces_df, "doc_id")
    assert set(records(mixed_df, "source", "slot")) == {("hot", "mine"), (None, "mine")}
    for df in (mixed_df, *mix):
        df.explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)


def test_unsampled_texts_are_not_shuffled(sifting_spark, tmp_path):
    rows = {row[0]: row for row in corpus_rows()}
    corpus = queries.read_table(
        sifting_spark,
        store(tmp_path, "documents", document_table(rows.values())),
        "documents",
    )
    int_ids_df = corpus.withColumn("doc_id", corpus.doc_id.cast("int"))
    mix = mixing.plan_mix(
        int_ids_df, mixing.named_weights({"Z": 1, None: 3}), share=0.2
    )
    first_pieces = records(
        mix.pieces.where("first_word = 0 AND mostly_taken"),
        "doc_id",
        "slot",
        "position",
        "epoch",
    )
    sampled_df = mixing.sample_documents(corpus, mix)
    expected = [(*rows[doc_id], *draw) for doc_id, *draw in first_pieces]
    assert Counter(
        records(sampled_df, "doc_id", "text", "source", "draw.*")
    ) == Counter(expected)
    distinct_doc_count = len({doc_id for doc_id, *_ in first_pieces})
    (shuffled_rows,) = [
        shuffle.rows
        for shuffle in collect_shuffle_metrics(sampled_df)
        if "text" in str(shuffle.types)
    ]
    assert (
        distinct_doc_count
        <= shuffled_rows
        <= distinct_doc_count + 5
        < len(first_pieces)
        < len(rows) / 2
    )


def test_sampling_uses_shuffled_hash_join_without_sort_at_any_size(
    any_spark, tmp_path, capsys
):
    corpus = queries.read_table(
        any_spark,
        store(tmp_path, "documents", document_table(corpus_rows())),
        "documents",
    )
    mixing.sample_documents(corpus, queries.plan_corpus_mix(corpus)).explain()
    plan = capsys.readouterr().out
    assert (
        re.search("ShuffledHashJoin .* Inner, BuildRight", plan) and "Sort" not in plan
    )


def test_duplicate_and_null_id_rows_are_separate_documents(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, "c d", "s"),
        (None, "e f", "s"),
        (2, "g h", "s"),
    ]
    corpus = spark.createDataFrame(document_table(rows))
    mix = mixing.plan_mix(corpus, mixing.cyclic_weights(1), share=9)
    assert records(mix.usage, "taken", "target") == [(6, 30.0)] * 5
    assert Counter(
        records(
            mixing.sample_in_training_order(corpus, mix), "doc_id", "text", "source"
        )
    ) == Counter(rows * 3)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    mix = queries.plan_corpus_mix(spark.createDataFrame(document_table(rows)))
    assert records(mix.usage, "target", "taken") == [(0.0, 0)] * len(rows)
    assert mix.pieces.isEmpty()
