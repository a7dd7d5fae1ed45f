"""Test detection and redaction of toxic sentences in documents that score as clean overall. All insults are synthetic."""

import pytest
from pyspark.sql import functions as F

from fraudloom.llm import toxicity
from fraudloom.llm.toxic_passages import find_toxic_passages, redact_toxic_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_in_id_order,
    prose,
    with_conflicting_columns,
)

TOXIC_TEXT = "You stupid, worthless scum!"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *map(prose, range(270)),
        *(f"{prose(-seed)} Shut up, you idiot, you loser." for seed in range(1, 31)),
    ]
    return toxicity.train(
        make_documents_df(spark, texts),
        spark.createDataFrame([], "doc_id long, label int"),
    ).model


def test_finds_toxic_sentence_in_document_scored_as_clean(spark, model):
    prefix = f"😀 {prose(1000, 3000)}\n"
    # The randomly generated syllables happen to spell one real insult.
    clean_text = prose(1002, 3000).replace(" loser ", " ")
    corpus = make_documents_df(
        spark, [f"{prefix}{TOXIC_TEXT} {prose(1001)}", clean_text]
    )
    assert toxicity.drop_toxic(corpus, model).count() == 2
    expected_span = "toxic", len(prefix), len(prefix) + len(TOXIC_TEXT), False
    assert collect_in_id_order(find_toxic_passages(corpus, model), "spans") == [
        [expected_span],
        [],
    ]


def test_redaction_merges_adjacent_toxic_sentences_and_preserves_other_text(
    spark, model
):
    texts = [
        f"Hello. {TOXIC_TEXT}\r\n{TOXIC_TEXT} See a.b/c? Vile sh!t, moron \nBye",
        *EDGE_CASE_TEXTS,
        "!" * 300_000 + " x",
    ]
    corpus = with_conflicting_columns(make_documents_df(spark, texts))
    redacted_df = redact_toxic_passages(corpus.union(corpus), model)
    assert redacted_df.columns == corpus.columns
    assert collect_in_id_order(redacted_df, "text")[::2] == [
        "Hello. [TOXIC] See a.b/c? [TOXIC] \nBye",
        *texts[1:],
    ]


@pytest.mark.parametrize("texts", [[], [None], ["..."]])
def test_corpus_without_words_has_no_passages(spark, model, texts):
    assert collect_in_id_order(
        find_toxic_passages(make_documents_df(spark, texts), model), "spans"
    ) == [[]] * len(texts)


def test_model_json_round_trip_preserves_scores(spark, model):
    loaded_model = toxicity.ToxicityModel.from_json(model.to_json())
    corpus = make_documents_df(spark, [TOXIC_TEXT, "I will hurt you, loser.", prose(7)])
    scores = corpus.select(
        model.score(F.col("text")), loaded_model.score(F.col("text"))
    ).collect()
    assert len(set(scores)) == 3 and all(
        original == loaded for original, loaded in scores
    )
