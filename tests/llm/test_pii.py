"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import re
from random import Random

import numpy as np
import pytest

from fraudloom.llm import pii, queries
from fraudloom.llm.random_fields import Edges, with_loops
from fraudloom.llm.spans import build_span_report
from fraudloom.llm.starters.personal_data import generate_labelled_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document_table,
    make_documents_df,
    collect_in_id_order,
    prose,
    store,
    with_conflicting_columns,
)
from tests.llm.personal_texts import ANNOTATED_TEXTS, text_and_spans
from tests.llm.test_random_fields import brute_force_marginals

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def model(spark):
    return pii.train(generate_labelled_texts(spark))


def is_valid_match(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    if kind == "card":
        luhn_digits = "".join(
            str(digit * (1 + index % 2)) for index, digit in enumerate(reversed(digits))
        )
        return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_matches(text: str) -> list[str]:
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    matches.sort(key=lambda pair: pair[1].start())
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]


def added(spark, model, *texts: str) -> list[list[tuple[str, str]]]:
    spans_by_doc = collect_in_id_order(
        pii.find_personal_data(make_documents_df(spark, texts), model), "spans"
    )
    return [
        [(s.kind, text[s.start : s.end]) for s in spans if not s.by_pattern]
        for text, spans in zip(texts, spans_by_doc)
    ]


def test_pattern_findings_match_reference_regexes(spark, model):
    rng = Random(0)
    parts = [
        "a",
        "_",
        "@",
        "b.c",
        ".",
        " ",
        "-",
        "+1",
        "(",
        ")",
        "1.2",
        "256",
        "007",
        "4" + "1" * 15,
        "5550",
        "😀",
        "٣",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=40)) for _ in range(1500)),
        prose(0, 3000) + " a@b.c",
    ]
    corpus = with_conflicting_columns(make_documents_df(spark, texts))
    rows = build_span_report(
        pii.find_personal_data(corpus.union(corpus), model), pii.PATTERN_KINDS
    ).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        expected = reference_matches(texts[row.doc_id] or "")
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [span for span in row.spans.split(",") if span in expected] == expected
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in expected) for kind in PATTERNS
        ]
    assert all(sum(row[column] for row in rows) > 10 for column in (1, 2, 3, 4))


def test_model_detects_free_form_pii(spark, model):
    text = (
        "My name is Xiulan Zhou and I live at 742 Evergreen Terrace, Springfield, IL 62704. Please note the "
        "SSN: 078-05-1120 and call (202) 555-0143 today. I was born on 1985-03-14 and I like Paris in May."
    )
    assert added(spark, model, text) == [
        [
            ("name", "Xiulan Zhou"),
            ("address", "742 Evergreen Terrace, Springfield, IL 62704"),
            ("identifier", "078-05-1120"),
            ("phone", "(202) 555-0143"),
            ("birth_date", "1985-03-14"),
        ]
    ]


def test_redaction_replaces_each_finding_once(spark, model):
    texts = [
        "Ask Dr. Okafor at ok@example.org or +4111 1111 1111 116 today.",
        None,
        prose(1),
    ]
    redacted_df = pii.redact_personal_data(make_documents_df(spark, texts), model)
    assert collect_in_id_order(redacted_df, "text") == [
        "Ask Dr. [NAME] at [EMAIL] or [PHONE] today.",
        *texts[1:],
    ]


def test_cue_propagates_to_all_mentions_within_same_document(spark, model):
    no_cue_text = (
        "".join(f"{prose(n)}\nOkafor went home.\n" for n in range(30))
        + "Nobody saw OKAFOR again."
    )
    repeated_number = f"Reach us on +1 (202) 555-0143 today.\n{prose(1)}\nThe total 2025550143 was busy."
    with_cue, without_cue, phone_spans = added(
        spark,
        model,
        f"{no_cue_text} We thank Dr. Okafor for it.",
        no_cue_text,
        repeated_number,
    )
    assert with_cue == [("name", "Okafor")] * 30 + [
        ("name", "OKAFOR"),
        ("name", "Okafor"),
    ]
    assert without_cue == []
    assert phone_spans == [("phone", "2025550143")]


def test_detects_uncapitalised_names_after_cue(spark, model):
    names_by_text = {
        "my name is john smith": ["john smith"],
        "hello, my name is xiulan zhou and i like tea.": ["xiulan zhou"],
        "İ think dr. okafor arrived late.": ["okafor"],
        "My name is 王伟.": ["王伟"],
        "Ask Dr. محمد about it.": ["محمد"],
        "please contact support, we miss deadlines and my name is not on the list.": [],
        "The sign reads 東京 大学 in red.": [],
    }
    assert added(spark, model, *names_by_text) == [
        [("name", name) for name in names] for names in names_by_text.values()
    ]


def test_detects_lowercase_mention_without_suppressing_other_mentions(spark, model):
    no_cue_text = f"Okafor went home.\n{prose(1)}\nNobody saw okafor again."
    ambiguous_text = "We thank Dr. Will Okafor for it. It will rain."
    with_cue, without_cue, ambiguous_spans = added(
        spark,
        model,
        f"{no_cue_text} We thank Dr. Okafor for it.",
        no_cue_text,
        ambiguous_text,
    )
    assert with_cue == [("name", "Okafor"), ("name", "okafor"), ("name", "Okafor")]
    assert without_cue == []
    assert ambiguous_spans == [("name", "Will Okafor")]


def test_distant_evidence_propagates_to_adjacent_tokens_in_any_script(spark, model):
    texts = (
        "We thank Dr. Okafor for it. Later on Chidi Okafor went home.",
        "Ask Dr. Ẩn or Dr. Պետրոսյան about it.",
    )
    expected_names = [["Okafor", "Chidi Okafor"], ["Ẩn", "Պետրոսյան"]]
    assert added(spark, model, *texts) == [
        [("name", name) for name in names] for names in expected_names
    ]


def test_inference_over_both_edge_types_approximates_brute_force(model):
    edge_list = [(0, 1, 0), (2, 3, 0), (0, 2, 3), (1, 3, 3), (1, 4, 3), (3, 4, 3)]
    scores = np.random.default_rng(0).normal(size=(5, len(pii.LABELS)))
    edges = Edges(*np.array(edge_list).T)
    scores[4, pii.LABELS.index("name")] += 8
    potentials = np.exp(model.edge_weights)
    beliefs = np.exp(model.infer(scores, edges, potentials).beliefs)
    expected = brute_force_marginals(
        pii.share_penalty_across_mentions(scores, edges, potentials),
        edge_list,
        potentials,
    )
    assert beliefs / beliefs.sum(axis=1, keepdims=True) == pytest.approx(
        expected, abs=0.03
    )


def test_belief_propagation_converges_early_on_long_document(spark, model):
    def infer_with_fewer_sweeps(scores, edges, potentials):
        return with_loops(
            pii.share_penalty_across_mentions(scores, edges, potentials),
            edges,
            potentials,
            max_sweeps=25,
        )

    text = (
        "".join(f"{prose(n, 1)} Later on Chidi Okafor went home.\n" for n in range(300))
        + "We thank Dr. Okafor."
    )
    assert added(spark, model._replace(infer=infer_with_fewer_sweeps), text) == added(
        spark, model, text
    )


def test_precision_and_recall_on_annotated_multilingual_texts(spark, model):
    texts, annotations = zip(*map(text_and_spans, ANNOTATED_TEXTS))
    predictions = added(spark, model, *texts)
    true_positives = sum(
        len({*predicted} & {*expected})
        for predicted, expected in zip(predictions, annotations)
    )
    assert (
        true_positives / sum(len({*spans}) for spans in predictions) > 0.85
        and true_positives / sum(len({*spans}) for spans in annotations) > 0.85
    )


def test_precision_and_recall_on_held_out_spans(spark, model):
    examples_df = generate_labelled_texts(spark, count=300, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    true_positives = n_predicted = n_expected = 0
    for row in pii.find_personal_data(examples_df, model).collect():
        pattern_offsets = {span[1:3] for span in row.spans if span.by_pattern}
        predicted, expected = (
            {span for span in spans if span[1:3] not in pattern_offsets}
            for spans in (row.spans, row.truth)
        )
        true_positives = true_positives + len(predicted & expected)
        n_predicted = n_predicted + len(predicted)
        n_expected = n_expected + len(expected)
    assert true_positives / n_predicted > 0.95 and true_positives / n_expected > 0.9


def test_no_false_positives_on_sample_documents_without_pii(spark, data_root):
    rows = queries.personal_data_findings(spark, str(data_root / "sf0.01")).collect()
    assert len(rows) == 1000
    assert [row.spans for row in rows if row.spans and not any(row[1:5])] == []


def test_handles_long_runs_of_digits_and_punctuation(spark, model):
    texts = [
        "1" * 200_000,
        "1." * 100_000,
        "a" * 200_000 + "@",
        "@a" * 100_000,
        "+1" + " " * 200_000,
        "A " * 100_000,
    ]
    spans_by_doc = collect_in_id_order(
        pii.find_personal_data(make_documents_df(spark, texts), model), "spans"
    )
    assert [sum(span.by_pattern for span in spans) for spans in spans_by_doc] == [
        0,
        25_000,
        0,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("texts", [[], [None], ["nothing here"]])
def test_corpus_without_tokens_has_no_findings(spark, model, texts):
    assert added(spark, model, *texts) == [[]] * len(texts)


def test_empty_corpus_returns_no_rows(spark, model, tmp_path):
    assert queries.personal_data_findings(
        spark, store(tmp_path, "documents", document_table([])), model
    ).isEmpty()
