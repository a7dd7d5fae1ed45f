"""Locate toxic passages in a text using the classifier trained by ``toxicity``.

A document's score depends on the density of toxic terms, so one abusive sentence barely affects a long text. This module
scores each sentence independently, so a long and otherwise useful document can be kept with that sentence removed. A
single high-weight word can flag a sentence; raise ``min_score`` to require more evidence.

A sentence ends at the end of a line, or at ".", "!" or "?" followed by whitespace. No shuffle is required. Each row is
processed independently: null or empty texts have no passages, long texts are not truncated, and empty input produces
an empty result.
"""

import re
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.llm.label_model import sigmoid
from fraudloom.llm.spans import SPANS_TYPE, Span, redacted, with_text
from fraudloom.llm.toxicity import ToxicityModel
from fraudloom.llm.udfs import map_texts

SPAN_KIND = "toxic"

_SENTENCE_PATTERN = re.compile(r"\S(?:[^.!?\n]++|[.!?]++(?=\S))*+[.!?]*+")


def find_toxic_passages(
    documents: DataFrame, model: ToxicityModel, min_score: float = 0.5
) -> DataFrame:
    """Add or replace a ``spans`` column with one span per run of consecutive toxic sentences."""
    return documents.withColumn(
        "spans",
        map_texts(
            F.col("text"), partial(_detect_toxic_spans, model, min_score), SPANS_TYPE
        ),
    )


def redact_toxic_passages(
    documents: DataFrame, model: ToxicityModel, min_score: float = 0.5
) -> DataFrame:
    """Replace every passage that ``find_toxic_passages`` detects with ``[TOXIC]``."""

    def redact(texts: list[str]) -> list[str]:
        return list(map(redacted, texts, _detect_toxic_spans(model, min_score, texts)))

    return with_text(documents, map_texts(F.col("text"), redact, pa.string()))


def _detect_toxic_spans(
    model: ToxicityModel, min_score: float, texts: list[str]
) -> list[list[Span]]:
    sentences = [
        (row, sentence)
        for row, text in enumerate(texts)
        for sentence in _SENTENCE_PATTERN.finditer(text)
    ]
    evidence = model.evidence(
        pa.array([sentence[0] for _, sentence in sentences] or [""])
    )
    spans_by_row = [[] for _ in texts]
    for (row, sentence), score in zip(
        sentences, sigmoid(model.bias + model.slope * evidence)
    ):
        if score >= min_score:
            spans, start = spans_by_row[row], sentence.start()
            end = start + len(sentence[0].rstrip())
            if spans and texts[row][spans[-1].end : start].isspace():
                start = spans.pop().start
            spans.append(Span(SPAN_KIND, start, end, by_pattern=False))
    return spans_by_row
