"""Score document quality using regularised quadratic discriminant analysis.

Each text is summarised by a few statistics, transformed to be approximately normal. Good and poor documents are each
modelled as a Gaussian with its own covariance: good prose clusters tightly, while low-quality text deviates in many
directions, so the classes are not linearly separable. Covariances are shrunk towards the pooled covariance and a scaled
identity matrix, following Friedman, "Regularized Discriminant Analysis" (1989).

Training aggregates moments over all labelled rows in Spark, and text is never shuffled. Null text is treated as empty,
and empty text is scored normally. Rows are scored independently, so duplicate rows get the same score and an empty
DataFrame produces an empty result.
"""

import math
import operator
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.llm.udfs import chunked_udf, to_code_points, map_texts

STATISTICS = (
    "words",
    "word_length",
    "short_words",
    "commonest_word",
    "repeated_words",
    "echoed_words",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "line_length",
    "repeated_lines",
    "unfinished_lines",
    "redundancy",
)

# Smooth ratios with this many typical pseudo-observations so that very short texts are not outliers.
_SMOOTHING_PSEUDOCOUNT = 10
# Minimum standard deviation of each statistic, even if it is constant across a class's training examples.
_MIN_STDDEV = 0.06

_OTHER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL, _UNSEEN = range(6)
_SENTENCE_ENDS = (".", "!", "?", '"', "”", "。")
_PROSE_PUNCTUATION = ".,;:?'\"()-–—‘’“”«»¿。、，"


class Gaussian(NamedTuple):
    """Gaussian for one class. ``whitening`` is the covariance's inverse Cholesky factor, precomputed in training."""

    mean: np.ndarray
    whitening: np.ndarray
    log_prior: float

    def log_density(self, statistics: np.ndarray) -> np.ndarray:
        """Return the joint log density up to a constant: log prior - (log det + squared Mahalanobis distance) / 2."""
        squared_distances = np.square((statistics - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return (
            self.log_prior
            + np.log(self.whitening.diagonal()).sum()
            - squared_distances / 2
        )


class QualityModel(NamedTuple):
    poor: Gaussian
    good: Gaussian

    def score(self, statistics: Column) -> Column:
        """Return the probability that a document is good, given its ``text_statistics``."""

        def predict_probabilities(rows: pa.Array) -> pa.Array:
            log_odds = self.good.log_density(_to_matrix(rows)) - self.poor.log_density(
                _to_matrix(rows)
            )
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return chunked_udf(predict_probabilities, pa.float64())(statistics)


def text_statistics(text: Column) -> Column:
    """Compute the ``STATISTICS`` array over each full text: log-transformed sizes and arcsine-square-root ratios."""

    def compute_batch_statistics(texts: list[str]) -> list[list[float]]:
        class_cache = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
        compressor = zstandard.ZstdCompressor(level=1)
        return [
            _compute_statistics(text, _count_characters(text, class_cache), compressor)
            for text in texts
        ]

    return map_texts(text, compute_batch_statistics, pa.list_(pa.float64()))


def train(
    examples: DataFrame, pooling: float = 0.1, shrinkage: float = 0.01
) -> QualityModel:
    """Fit the model on ``statistics`` and ``label`` (1 for good, 0 for poor), ignoring rows with any other label.

    ``pooling`` and ``shrinkage`` weight the pooled covariance and the scaled identity in each class's covariance.
    If either class is empty, every score is the smoothed fraction of good examples, or 0.5 if both are empty.
    """
    labelled_df = examples.filter(F.col("label").isin(0, 1)).select(
        F.col("label").cast("int"), "statistics"
    )
    grouped_moments = labelled_df.mapInArrow(
        _partial_moments, "label int, cell int, total double"
    ).groupBy("label", "cell")
    matrix_size = len(STATISTICS) + 1
    moments = np.zeros((2, matrix_size, matrix_size))
    for label, flat_index, total in grouped_moments.agg(
        F.sum(F.col("total").cast("decimal(38,12)"))
    ).collect():
        moments[label].flat[flat_index] = total
    counts = moments[:, 0, 0]
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    identity = np.eye(len(STATISTICS))
    if not counts.all():
        return QualityModel(
            *(
                Gaussian(np.zeros(len(STATISTICS)), identity, prior)
                for prior in log_priors
            )
        )
    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled_covariance = np.average(covariances, axis=0, weights=counts)

    def compute_whitening(covariance: np.ndarray) -> np.ndarray:
        blended = (1 - pooling) * covariance + pooling * pooled_covariance
        regularised = (1 - shrinkage) * blended + (
            shrinkage * blended.diagonal().mean() + _MIN_STDDEV**2
        ) * identity
        return np.linalg.inv(np.linalg.cholesky(regularised))

    return QualityModel(
        *map(Gaussian, means, map(compute_whitening, covariances), log_priors)
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return documents whose ``text`` scores at least ``min_score``, preserving all columns."""
    return documents.filter(model.score(text_statistics(F.col("text"))) >= min_score)


def _partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the Gram matrix of (1, statistics) per batch and label: the count, sums and sums of products."""
    for batch in batches:
        design_matrix = np.column_stack(
            [np.ones(len(batch)), _to_matrix(batch["statistics"])]
        )
        for label in (0, 1):
            class_rows = design_matrix[batch["label"].to_numpy() == label]
            totals = (class_rows.T @ class_rows).ravel()
            flat_indices = np.arange(len(totals), dtype=np.int32)
            yield pa.record_batch(
                {
                    "label": np.full_like(flat_indices, label),
                    "cell": flat_indices,
                    "total": totals,
                }
            )


def _to_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _compute_statistics(
    text: str, character_counts: list[int], compressor: zstandard.ZstdCompressor
) -> list[float]:
    words = text.split()
    word_counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    encoded = text.encode()
    return [
        math.log1p(len(words)) / 4,
        math.log(
            (lengths.sum() + 5 * _SMOOTHING_PSEUDOCOUNT)
            / (len(words) + _SMOOTHING_PSEUDOCOUNT)
        ),
        _smoothed_arcsine_ratio(np.count_nonzero(lengths <= 3), len(words), usual=0.35),
        _smoothed_arcsine_ratio(
            max(word_counts.values(), default=1) - 1, len(words), usual=0.05
        ),
        _smoothed_arcsine_ratio(len(words) - len(word_counts), len(words)),
        _smoothed_arcsine_ratio(sum(map(operator.eq, words, words[1:])), len(words)),
        _smoothed_arcsine_ratio(character_counts[_CAPITAL], len(text)),
        _smoothed_arcsine_ratio(character_counts[_DIGIT], len(text)),
        _smoothed_arcsine_ratio(character_counts[_PUNCTUATION], len(text)),
        _smoothed_arcsine_ratio(character_counts[_SYMBOL], len(text)),
        math.log((len(words) + _SMOOTHING_PSEUDOCOUNT) / (len(lines) + 1)) / 4,
        _smoothed_arcsine_ratio(len(lines) - len(set(lines)), len(lines)),
        _smoothed_arcsine_ratio(
            sum(not line.endswith(_SENTENCE_ENDS) for line in lines), len(lines)
        ),
        _smoothed_arcsine_ratio(
            max(len(encoded) - len(compressor.compress(encoded)), 0), len(encoded)
        ),
    ]


def _smoothed_arcsine_ratio(count: int, total: int, usual: float = 0.0) -> float:
    return math.asin(
        math.sqrt(
            (count + usual * _SMOOTHING_PSEUDOCOUNT) / (total + _SMOOTHING_PSEUDOCOUNT)
        )
    )


def _count_characters(text: str, class_cache: np.ndarray) -> list[int]:
    """Count characters per class. ``class_cache`` stores the class of every code point seen so far."""
    code_points = to_code_points(text)
    counts = np.bincount(class_cache.take(code_points), minlength=_UNSEEN + 1)
    if not counts[_UNSEEN]:
        return counts.tolist()
    for character in set(text):
        class_cache[ord(character)] = _classify_character(character)
    return _count_characters(text, class_cache)


def _classify_character(character: str) -> int:
    if character.isupper():
        return _CAPITAL
    if character.isdigit():
        return _DIGIT
    if character.isspace() or unicodedata.category(character)[0] in "LM":
        return _OTHER
    return _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL
