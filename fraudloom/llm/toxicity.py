"""Weakly supervised toxicity scoring: noisy voters (labelling functions) label the corpus to train a linear classifier.

1. Handwritten lexicons and patterns are combined with lexicons mined from a bounded sample of labelled documents, if any.
2. The voters run on all documents, and a generative ``label_model`` estimates their accuracies and correlations.
3. Its posterior probabilities serve as soft labels for all documents. Each hashed word and stem, and each handwritten
   voter's hits, get a weight from their smoothed log odds under those labels.
4. A text's *evidence* is the sum of its weights, normalised by word count. Logistic regression on the soft labels fits
   a slope and a bias to it. The classifier is therefore linear in a text's word frequencies, and generalises to abuse
   that no voter covers.

Texts are scanned three times and never shuffled. A score depends only on the text: null is treated as empty, an empty
text has zero evidence, long texts are not truncated, and duplicate rows get the same score. Labels other than 0 and 1
or with a null id are ignored, and a document with both labels is treated as toxic. Without documents or labels, the
model falls back to the handwritten voters. Columns other than ``doc_id``, ``text`` and ``label`` are ignored.
"""

import json
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.llm import label_model
from fraudloom.llm.label_model import LabelModel, sigmoid
from fraudloom.llm.toxicity_voters import (
    STEM_LENGTHS,
    TOXIC,
    HANDWRITTEN_VOTERS,
    Lexicon,
    Pattern,
    Voter,
    Words,
    cast_votes,
    count_hits,
)
from fraudloom.llm.tree_sums import tree_sum
from fraudloom.llm.udfs import chunked_udf, iter_chunks, sanitise_text
from fraudloom.operators.relational import sample_by_hash
from fraudloom.scratch import keep

MAX_LABELLED = 20_000
MAX_MINED_TERMS = 3_000
HASH_BUCKETS = 2**19

_CHUNK_BYTES = 2**22
# A document contributes a full count for a word at or above this density, and a proportional count below it. This
# stops long documents, which contain nearly every word by chance, from adding noise to the counts.
_SATURATION_DENSITY = 0.003
# A document contributes to a stem's count once per distinct word with that stem, up to this cap.
_WORDS_PER_STEM = 3.0
# Additive smoothing: each term starts with this many pseudo-documents, split according to the class prior.
_PRIOR_DOCUMENTS = 3.0
# A term's weight is 0 up to the first of these toxicity odds ratios and saturates at 1 from the second.
_WEAKEST_ODDS, _STRONGEST_ODDS = 10.0, 40.0
# Prior bias and slope (for evidence in percent), and the strength of the L2 regularisation towards them.
_ASSUMED_LINE, _RIDGE = np.array([-4.0, 4.0]), 0.1


class ToxicityModel(NamedTuple):
    """Linear toxicity classifier. ``weights`` has one entry per hash bucket, followed by one per voter."""

    voters: Sequence[Voter]
    weights: np.ndarray
    bias: float
    slope: float

    def score(self, text: Column) -> Column:
        """Return the probability that each text as a whole is toxic."""
        evidence_udf = chunked_udf(
            lambda texts: pa.array(self.evidence(texts)), pa.float64(), _CHUNK_BYTES
        )
        return self.probability(evidence_udf(sanitise_text(text)))

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's total feature weight per 100 words."""
        words = Words.of(texts)
        return _compute_evidence(
            words, count_hits(texts, words, self.voters), self.weights
        )

    def probability(self, evidence: Column) -> Column:
        return 1 / (1 + F.exp(-self.bias - self.slope * evidence))

    def to_json(self) -> str:
        """Serialise the model to JSON so that later crawls can be scored consistently without retraining."""
        voters = [[type(voter).__name__, *voter] for voter in self.voters]
        weights = [
            [int(index), float(self.weights[index])]
            for index in np.flatnonzero(self.weights)
        ]
        return json.dumps(self._replace(voters=voters, weights=weights)._asdict())

    @classmethod
    def from_json(cls, text: str) -> "ToxicityModel":
        parsed = cls(**json.loads(text))
        voter_types = {
            voter_type.__name__: voter_type for voter_type in (Lexicon, Pattern)
        }
        weights = np.zeros(HASH_BUCKETS + len(parsed.voters), np.float32)
        for index, weight in parsed.weights:
            weights[index] = weight
        return parsed._replace(
            voters=[
                voter_types[type_name](*fields) for type_name, *fields in parsed.voters
            ],
            weights=weights,
        )


class Training(NamedTuple):
    """The classifier, all voters, the fitted label model, and the ``posterior`` and ``score`` for each ``doc_id``."""

    model: ToxicityModel
    voters: Sequence[Voter]
    label_model: LabelModel
    scores: DataFrame


def train(
    documents: DataFrame,
    labels: DataFrame,
    handwritten_voters: Sequence[Voter] = HANDWRITTEN_VOTERS,
    max_labelled: int = MAX_LABELLED,
) -> Training:
    """Train on all documents, using the ``label`` of at most ``max_labelled`` of them, sampled by lowest id hash."""
    texts = documents.select("doc_id", sanitise_text(F.col("text")).alias("text"))
    valid_labels = labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
    gold_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    gold_labels = F.broadcast(
        keep(sample_by_hash(gold_labels, ["doc_id"], max_labelled))
    )
    voters = (*handwritten_voters, *mine_lexicons(texts.join(gold_labels, "doc_id")))

    def compute_votes(chunk: pa.Array) -> pa.Array:
        words = Words.of(chunk)
        return pa.array(
            label_model.pack_votes(
                cast_votes(count_hits(chunk, words, voters), words, voters)
            )
        )

    votes = texts.select(
        "doc_id",
        chunked_udf(compute_votes, pa.int64(), _CHUNK_BYTES)("text").alias("votes"),
    )
    fitted_label_model = label_model.fit(
        votes.join(gold_labels, "doc_id", "left"),
        [voter.stands_for for voter in voters],
    )

    def featurise_and_label(chunk: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        words = Words.of(chunk)
        hits = count_hits(chunk, words, voters)
        return (
            words,
            hits[:, : len(handwritten_voters)],
            fitted_label_model.posterior(cast_votes(hits, words, voters)),
        )

    def accumulate_batch(class_counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for (chunk,) in iter_chunks([batch["text"]], _CHUNK_BYTES):
            _accumulate_class_counts(class_counts, *featurise_and_label(chunk))

    weights = _weights(
        tree_sum(
            texts.select("text"),
            accumulate_batch,
            (2, HASH_BUCKETS + len(handwritten_voters)),
        ),
        fitted_label_model.prior,
        handwritten_voters,
    )

    def build_examples(chunk: pa.Array) -> pa.Array:
        words, hits, posterior = featurise_and_label(chunk)
        return pa.StructArray.from_arrays(
            [_compute_evidence(words, hits, weights), posterior],
            ["evidence", "posterior"],
        )

    example_udf = chunked_udf(
        build_examples,
        pa.struct({"evidence": pa.float64(), "posterior": pa.float64()}),
        _CHUNK_BYTES,
    )
    examples = keep(
        texts.select("doc_id", example_udf("text").alias("example")).select(
            "doc_id", "example.*"
        )
    )
    model = ToxicityModel(
        handwritten_voters, weights, *_fit_logistic_regression(examples)
    )
    scores = examples.select(
        "doc_id", "posterior", model.probability(F.col("evidence")).alias("score")
    )
    return Training(model, voters, fitted_label_model, scores)


def mine_lexicons(
    examples: DataFrame, max_terms: int = MAX_MINED_TERMS
) -> list[Lexicon]:
    """Mine lexicons of predominantly toxic words, and stems of each length, from rows of ``text`` and ``label``.

    Each term list produces two voters: one with the default thresholds and a stricter one that requires multiple hits.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, labels in iter_chunks(batch.columns, _CHUNK_BYTES):
                words = Words.of(texts)
                for kind, terms in enumerate(words.terms):
                    dict_encoded = terms.dictionary_encode()
                    n_terms = len(dict_encoded.dictionary)
                    clean, toxic = _compute_class_counts(
                        words,
                        dict_encoded.indices.fill_null(-1).to_numpy(),
                        n_terms,
                        labels.to_numpy(),
                    )
                    yield pa.record_batch(
                        [np.full(n_terms, kind), dict_encoded.dictionary, clean, toxic],
                        names=columns,
                    )

    columns = ["kind", "term", "clean", "toxic"]
    partial_counts = examples.select(sanitise_text(F.col("text")), "label").mapInArrow(
        count_terms, "kind long, term string, clean double, toxic double"
    )
    totals = partial_counts.groupBy("kind", "term").agg(
        *(F.round(F.sum(name), 6).alias(name) for name in columns[2:])
    )
    toxic_rate = F.col("toxic") / (F.col("toxic") + F.col("clean") + _PRIOR_DOCUMENTS)
    top_terms = (
        totals.where(toxic_rate >= 0.5)
        .orderBy(toxic_rate.desc(), "term")
        .limit(max_terms)
        .collect()
    )
    lexicons = []
    for kind, name in enumerate(
        ["words", *(f"stems_{length}" for length in STEM_LENGTHS)]
    ):
        terms = [row.term for row in top_terms if row.kind == kind]
        lexicons += [
            Lexicon(f"mined_{name}", terms),
            Lexicon(f"many_mined_{name}", terms, TOXIC, 2, 0.008),
        ]
    return lexicons


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, max_score: float = 0.3
) -> DataFrame:
    """Return the documents whose ``text`` scores below ``max_score``, preserving all columns."""
    return documents.where(model.score(F.col("text")) < max_score)


def _hash_to_buckets(terms: pa.Array) -> np.ndarray:
    """Return each term's hash bucket, or -1 for null."""
    dict_encoded = terms.dictionary_encode()
    hashes = pd.util.hash_array(
        dict_encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    return np.append((hashes % HASH_BUCKETS).astype(np.int64), -1)[
        dict_encoded.indices.fill_null(-1).to_numpy()
    ]


def _compute_class_counts(
    words: Words, feature_ids: np.ndarray, n_features: int, labels: np.ndarray
) -> np.ndarray:
    """Return weighted clean and toxic document counts per feature. ``feature_ids`` has one id, or -1, per distinct word."""
    codes, doc_feature_keys = pd.factorize(
        words.owners << 32 | feature_ids[words.uses] + 1
    )
    doc_indices = doc_feature_keys >> 32
    shifted_ids = doc_feature_keys & 2**32 - 1
    word_presence = _presence(words.times, words.padded_sizes[words.owners])
    presence = np.minimum(np.bincount(codes, word_presence), _WORDS_PER_STEM)
    toxic = presence * labels[doc_indices]
    return np.array(
        [
            np.bincount(shifted_ids, weights, n_features + 1)[1:]
            for weights in (presence - toxic, toxic)
        ],
        np.float64,
    )


def _accumulate_class_counts(
    class_counts: np.ndarray, words: Words, hits: np.ndarray, labels: np.ndarray
) -> None:
    for terms in words.terms:
        class_counts[:, :HASH_BUCKETS] += _compute_class_counts(
            words, _hash_to_buckets(terms), HASH_BUCKETS, labels
        )
    class_counts[:, HASH_BUCKETS:] += np.array([1 - labels, labels]) @ _presence(
        hits, words.padded_sizes[:, None]
    )


def _presence(counts: np.ndarray, doc_lengths: np.ndarray) -> np.ndarray:
    return np.minimum(counts / (doc_lengths * _SATURATION_DENSITY), 1.0)


def _weights(
    class_counts: np.ndarray, prior: float, handwritten_voters: Sequence[Voter]
) -> np.ndarray:
    """Compute feature weights. Handwritten toxic voters get extra toxic pseudo-counts, which the corpus can outweigh."""
    clean, toxic = class_counts + _PRIOR_DOCUMENTS * np.array([[1 - prior], [prior]])
    toxic[HASH_BUCKETS:] += [
        _STRONGEST_ODDS * _PRIOR_DOCUMENTS * prior * voter.stands_for
        for voter in handwritten_voters
    ]
    odds_ratio = toxic / clean * (1 - prior) / prior
    return np.clip(
        np.log(odds_ratio / _WEAKEST_ODDS) / np.log(_STRONGEST_ODDS / _WEAKEST_ODDS),
        0,
        1,
    ).astype(np.float32)


def _compute_evidence(
    words: Words, hits: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the total feature weight per 100 words. Each word takes the maximum weight among its terms."""
    bucket_weights = np.append(weights[:HASH_BUCKETS], 0)
    word_weights = np.max(
        [bucket_weights[_hash_to_buckets(terms)] for terms in words.terms], axis=0
    )
    total = (
        np.bincount(words.owners, word_weights[words.uses] * words.times, len(hits))
        + hits @ weights[HASH_BUCKETS:]
    )
    return 100 * total / words.padded_sizes


def _fit_logistic_regression(examples: DataFrame) -> tuple[float, float]:
    """Fit the bias and slope that minimise expected log loss over all examples, using Newton's method with step halving.

    Evidence is a bounded ratio, so Spark aggregates the examples into a bounded number of bins of width 0.01.
    """
    evidence_bin = F.round("evidence", 2).alias("level")
    histogram = (
        examples.groupBy(evidence_bin)
        .agg(F.count("*"), F.sum("posterior"))
        .orderBy("level")
        .toArrow()
    )
    bins, doc_counts, toxic_counts = (column.to_numpy() for column in histogram.columns)
    features = np.column_stack([np.ones(len(bins)), bins])

    def compute_loss(coefs: np.ndarray) -> float:
        penalty = _RIDGE / 2 * np.square(coefs - _ASSUMED_LINE).sum()
        return (
            doc_counts @ np.logaddexp(0, features @ coefs)
            - toxic_counts @ features @ coefs
            + penalty
        )

    coefs, step = _ASSUMED_LINE, np.ones(2)
    while np.abs(step).max() > 1e-7:
        predicted = sigmoid(features @ coefs)
        gradient = features.T @ (doc_counts * predicted - toxic_counts) + _RIDGE * (
            coefs - _ASSUMED_LINE
        )
        hessian = (
            features.T * doc_counts * predicted * (1 - predicted)
        ) @ features + _RIDGE * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > 1e-7 and compute_loss(coefs - step) >= compute_loss(
            coefs
        ):
            step /= 2
        coefs = coefs - step
    return float(coefs[0]), float(coefs[1])
