"""Test the label model on simulated votes with known parameters, and the classifier on held-out documents.

All insults are synthetic test data.
"""

import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fraudloom.llm import label_model, queries, toxicity
from fraudloom.llm.toxicity_voters import (
    HANDWRITTEN_VOTERS,
    Pattern,
    Words,
    cast_votes,
    count_hits,
)
from tests.compare import records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document_table,
    make_documents_df,
    collect_in_id_order,
    prose,
    store,
    with_conflicting_columns,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
HIT_RATES = np.array([0.8, 0.7, 0.6, 0.5, 0.75, 0.4])
ERROR_RATES = np.array([0.02, 0.05, 0.01, 0.03, 0.04, 0.08])


def simulate_votes(num_correlated: int) -> tuple[np.ndarray, np.ndarray]:
    """Return labels and votes from independent voters, plus near-duplicates of the last, least accurate voter."""
    rng = np.random.default_rng(0)
    labels = rng.random(60_000) < 0.15
    votes = rng.random((len(labels), len(HIT_RATES))) < np.where(
        labels[:, None], HIT_RATES, ERROR_RATES
    )
    return labels, np.column_stack(
        [votes, votes[:, -1:] ^ (rng.random((len(labels), num_correlated)) < 0.002)]
    )


def no_labels(spark):
    return spark.createDataFrame([], "doc_id long, label int")


@pytest.mark.parametrize("echoes", [0, 1, 3])
def test_recovers_accuracies_and_correlations_without_labels(spark, echoes):
    labels, votes = simulate_votes(echoes)
    df = spark.createDataFrame(
        pa.table({"votes": label_model.pack_votes(votes)})
    ).withColumn("label", F.lit(None))
    model = label_model.fit(df, [1] * votes.shape[1])
    assert model.prior == pytest.approx(0.15, abs=0.01)
    np.testing.assert_allclose(
        model.precisions, labels.astype(int) @ votes / votes.sum(axis=0), atol=0.03
    )
    dependent_pairs = [
        {voter, parent} for voter, parent in enumerate(model.parents) if voter != parent
    ]
    assert len(dependent_pairs) == echoes and all(
        min(pair) >= 5 for pair in dependent_pairs
    )
    assert (model.correlations[5, 5:] > 0.9).all() and (
        np.abs(model.correlations[5, :5]) < 0.03
    ).all()
    toxic, clean = (
        np.where(votes[:, :6], rates, 1 - rates).prod(axis=1)
        for rates in (HIT_RATES, ERROR_RATES)
    )
    assert (
        np.abs(
            model.posterior(votes) - 0.15 * toxic / (0.15 * toxic + 0.85 * clean)
        ).mean()
        < 0.005
    )


@pytest.mark.parametrize("labelled", [1_000, 30_000])
def test_unlabelled_rows_do_not_override_labels_when_only_one_voter_detects_toxicity(
    spark, labelled
):
    rng = np.random.default_rng(0)
    labels, is_foreign = rng.random((2, 60_000)) < [[0.1], [0.35]]
    handwritten_votes = (labels & ~is_foreign)[:, None] & (
        rng.random((len(labels), 3)) < 0.65
    )
    votes = np.column_stack([handwritten_votes, labels]) ^ (
        rng.random((len(labels), 4)) < 0.001
    )
    observed_labels = pa.array(
        labels.astype(int), mask=np.arange(len(labels)) >= labelled
    )
    df = spark.createDataFrame(
        pa.table({"votes": label_model.pack_votes(votes), "label": observed_labels})
    )
    is_flagged = label_model.fit(df, [1] * 4).posterior(votes) > 0.5
    assert (
        is_flagged[labels & is_foreign].mean() > 0.99
        and is_flagged[~labels].mean() < 0.01
    )


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("You are such an IDIOT, shut up!", {"stupidity", "attack", "dismissal"}),
        ("«Idiotically» vile—sh*t", {"stupidity", "disgust", "masked"}),
        ("I will hurt you. GET OUT!!", {"threat", "shouting"}),
        ("¡Qué IMBÉCIL! Thanks.", {"spanish", "courtesy"}),
        ("A scrap of Scunthorpe's oxymorons.", set()),
        ("trash " + "word " * 500, set()),
    ],
)
def test_text_triggers_expected_voters(text, names):
    texts = pa.array(["", text])
    words = Words.of(texts)
    empty_text_votes, votes = cast_votes(
        count_hits(texts, words, HANDWRITTEN_VOTERS), words, HANDWRITTEN_VOTERS
    )
    assert {
        voter.name for voter, fired in zip(HANDWRITTEN_VOTERS, votes) if fired
    } == names
    assert not empty_text_votes.any()


def test_classifier_learns_out_of_lexicon_insults_without_labels(spark):
    rng = Random(1)
    known = ["idiot", "moron", "loser", "clown", "scum", "trash"]
    unknown = ["zorblat", "grumf"]
    texts = [prose(seed) for seed in range(900)]
    texts += [
        " ".join([prose(-seed), *rng.sample(known, 3), rng.choice(unknown)])
        for seed in range(100)
    ]
    training = toxicity.train(
        with_conflicting_columns(make_documents_df(spark, texts)), no_labels(spark)
    )
    assert [
        score >= 0.3 for score in collect_in_id_order(training.scores, "score")
    ] == [False] * 900 + [True] * 100
    unseen_df = with_conflicting_columns(
        make_documents_df(
            spark, [prose(5000), prose(5000) + " zorblat grumf" * 4, None]
        )
    )
    clean_df = toxicity.drop_toxic(unseen_df, training.model)
    assert clean_df.columns == unseen_df.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [0, 2]


def test_high_recall_and_precision_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        records(scored_df.filter("held_out"), "toxic", "predicted")
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.93
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.93
    )


def test_classifier_learns_from_labels_without_handwritten_lexicons(spark, data_root):
    corpus, labels = (
        queries.read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    patterns = [voter for voter in HANDWRITTEN_VOTERS if isinstance(voter, Pattern)]
    scores = toxicity.train(
        corpus, labels.filter(~held_out).withColumnRenamed("toxic", "label"), patterns
    ).scores
    eval_df = scores.join(labels.filter(held_out), "doc_id").select(
        "toxic", F.col("score") >= queries.TOXICITY_THRESHOLD
    )
    confusion_matrix = Counter(records(eval_df))
    assert (
        confusion_matrix[1, True]
        / (confusion_matrix[1, True] + confusion_matrix[1, False])
        > 0.9
    )
    assert (
        confusion_matrix[1, True]
        / (confusion_matrix[1, True] + confusion_matrix[0, True])
        > 0.9
    )


def test_scores_are_independent_of_held_out_labels_and_file_layout(
    spark, data_root, tmp_path
):
    corpus, labels = (
        pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        for name in ("documents", "labels")
    )
    is_held_out = {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2
        for doc_id in sorted(corpus["doc_id"].to_pylist())
    }
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ is_held_out[row["doc_id"]]}
        for row in labels.to_pylist()
    ]
    store(tmp_path, "labels", pa.Table.from_pylist(flipped_labels, LABEL_SCHEMA))
    changed = queries.toxicity_scores(
        spark, store(tmp_path, "documents", corpus[70:], corpus[:70])
    )
    original = queries.toxicity_scores(spark, str(data_root / "sf0.001"))
    assert collect_in_id_order(changed, "held_out") == list(is_held_out.values())
    assert collect_in_id_order(changed, "score") == pytest.approx(
        collect_in_id_order(original, "score"), abs=1e-5
    )


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [None, ""],
        [*EDGE_CASE_TEXTS, "word " * 400_000, "You stupid, worthless scum."],
    ],
)
def test_scores_all_edge_case_and_duplicate_rows(spark, tmp_path, texts):
    rows = [(doc_id or None, text, None) for doc_id, text in enumerate(texts)] * 2
    labels = [
        {"doc_id": doc_id, "toxic": toxic}
        for doc_id, toxic in [(None, 1), (1, None), (2, 7), (3, 0), (99, 1)]
    ]
    store(tmp_path, "labels", pa.Table.from_pylist(labels, LABEL_SCHEMA))
    scored_rows = queries.toxicity_scores(
        spark, store(tmp_path, "documents", document_table(rows))
    ).collect()
    assert len(scored_rows) == len(rows) and len(set(scored_rows)) == len(texts)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert all(
        row.predicted == ("scum" in (texts[row.doc_id or 0] or ""))
        for row in scored_rows
    )
