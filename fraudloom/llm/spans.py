"""Schema, reporting and redaction helpers for detected text spans."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_pattern": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A half-open range of code points, ``[start, end)``, detected by a fixed pattern or by a model."""

    kind: str
    start: int
    end: int
    by_pattern: bool = True


def sort_spans(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort spans by start offset, breaking ties by the order of ``kinds``."""
    return sorted(spans, key=lambda span: (span.start, kinds.index(span.kind)))


def build_coverage_mask(text: str, spans: Iterable[Span]) -> bytearray:
    """Return a mask with one entry per code point: 1 if a span covers it, otherwise 0."""
    mask = bytearray(len(text))
    for span in spans:
        mask[span.start : span.end] = b"\x01" * (span.end - span.start)
    return mask


def redacted(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a ``[KIND]`` placeholder. Overlapping spans share the first span's placeholder."""
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= offset:
            parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and update ``n_chars`` if present. Null text stays null."""
    updated = documents.withColumn("text", F.when(F.col("text").isNotNull(), text))
    if "n_chars" not in documents.columns:
        return updated
    return updated.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def build_span_report(detections: DataFrame, pattern_kinds: Sequence[str]) -> DataFrame:
    """Summarise rows of ``doc_id`` and ``spans`` without exposing any of the text.

    ``n_<kind>`` counts the matches of each pattern. ``spans`` lists all detections as ``kind:start:end``.
    ``base_sha256`` hashes the same list restricted to pattern matches, so it is stable across model changes.
    """
    pattern_matches = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_matches, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    digest = F.sha2(format_spans(pattern_matches), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_matches, pattern_kinds),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )
