"""Text fingerprints that map small edit distances to small Hamming distances.

A random walk scans a text and emits one character per step. A random bit, shared by all texts and indexed by step and
character, decides whether it advances. An insertion misaligns the walks over two texts, but they then read different
bits until they resynchronise, after which their output matches again (Chakraborty, Goldenberg and Koucký, 2016).
A fingerprint samples a few such walks at evenly spaced steps across the whole text. Locality-sensitive hashing (LSH)
bands of randomly chosen samples generate candidate pairs (Zhang and Zhang, "EmbedJoin", 2017), which are then verified
by their true edit distance.

Walks offset by a word or a header are slow to resynchronise, so additional bands sample short walks that restart at
*anchors*: content-defined positions anywhere in the text, which are unaffected by shifts. Each such band combines
several anchors, so a single shared line rarely produces a candidate pair. The fingerprint also includes anchored walks,
so a shifted copy stays similar to its original at any length.

Identical texts have identical fingerprints and always match. For other pairs, recall falls as edit density rises,
regardless of length, and there are no false positives. ``Embedding.finding`` can raise recall up to 1. Null text is
treated as empty. No other column is read, regardless of its name, and empty input produces an empty result.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from fraudloom.llm.edit_distance import OVER_LIMIT, EditDistances
from fraudloom.llm.udfs import chunked_udf, to_code_points, map_texts, sanitise_text

NUM_WALKS = 4
SAMPLES_PER_WALK = 64
NUM_ANCHORS = 96
# Two texts still share 0.8 of their word 5-grams when this fraction of the longer one is added content.
MAX_EDIT_RATIO = 0.2

_FINGERPRINT_DTYPE = np.dtype(
    [
        ("length", ">u4"),
        ("samples", np.uint8, (NUM_WALKS, SAMPLES_PER_WALK)),
        ("anchored", np.uint8, NUM_ANCHORS),
    ]
)
_BAND_KEYS_TYPE = pa.list_(pa.int64())
_COMPARISONS_TYPE = pa.list_(
    pa.struct(
        {"likeness": pa.float64(), "is_candidate": pa.bool_(), "distance": pa.int64()}
    )
)
# The random bits repeat after this many steps. Symbols range from 1 to 255; a walk emits 0 past the end of its text.
_PERIOD = 4096
_ALPHABET_SIZE = 256
# Walks are vectorised across texts in strips of this many characters.
_STRIP_LENGTH = 128
# An anchor is selected by hashing one machine word of symbols. The walk after it is sampled at fixed step intervals.
_ANCHOR_LENGTH = 8
_ANCHORED_SAMPLES = 2
_ANCHORED_SPACING = 6
_ANCHORED_BATCH_SIZE = 128
# With more single-anchor bands than this, nearly every pair would become a candidate anyway.
_MAX_BANDS_PER_WALK = 64


class Embedding(NamedTuple):
    """Random seed and LSH parameters. Fingerprints are only comparable if they were computed with the same ``seed``."""

    seed: int = 0
    bands_per_walk: int = 16
    band_width: int = 12
    anchors_per_band: int = 6

    def finding(self, edit_share: float, recall: float = 0.95) -> "Embedding":
        """Return a copy tuned to reach ``recall`` even when ``edit_share`` of the characters are edited at random.

        The defaults suit changed words and passages; use this for scanned or garbled text. Shorter bands also generate
        more false candidates. A recall of 1 uses bands with no anchors, which all texts share, making the search exact
        but quadratic.
        """
        if recall >= 1:
            return self._replace(anchors_per_band=0)
        intact_prob = (1 - edit_share) ** _ANCHOR_LENGTH
        chars_per_walk = _ANCHORED_SAMPLES * _ANCHORED_SPACING // 2 + 1
        match_prob = (
            intact_prob / (2 - intact_prob) * (1 - edit_share) ** chars_per_walk
        )
        num_anchors = self.anchors_per_band
        num_bands = self.bands_per_walk
        while (1 - match_prob**num_anchors) ** (NUM_WALKS * num_bands) > 1 - recall:
            should_add_band = num_anchors == 1 and num_bands < _MAX_BANDS_PER_WALK
            num_anchors, num_bands = (
                (num_anchors, num_bands + 1)
                if should_add_band
                else (num_anchors - 1, self.bands_per_walk)
            )
        return self._replace(anchors_per_band=num_anchors, bands_per_walk=num_bands)

    def fingerprint(self, text: Column) -> Column:
        """Return a 356-byte fingerprint of the full text: its length, walk samples and anchored walk digests."""
        return map_texts(
            text,
            lambda texts: list(_compute_fingerprints(texts, self.seed)),
            pa.binary(),
            chunk_bytes=2**23,
        )

    def bands(
        self, fingerprint: Column, max_edit_share: float = MAX_EDIT_RATIO
    ) -> Column:
        """Return the LSH bucket keys derived from the full-text walks."""
        band_keys_udf = chunked_udf(
            lambda fingerprints: pa.array(
                self._spanning_keys(fingerprints, max_edit_share), _BAND_KEYS_TYPE
            ),
            _BAND_KEYS_TYPE,
        )
        return band_keys_udf(fingerprint)

    def anchored_bands(self, text: Column) -> Column:
        """Return the LSH bucket keys derived from the anchored walks."""
        return map_texts(text, self._anchored_keys, _BAND_KEYS_TYPE)

    def compare(
        self,
        reference: tuple[Column, Column],
        *others: tuple[Column, Column],
        max_edit_share: float = MAX_EDIT_RATIO
    ) -> Column:
        """Compare a (text, fingerprint) pair with each of ``others``, returning one struct per comparison.

        ``likeness`` is the greater of the fraction of matching samples in the best walk and the fraction of matching
        anchored walks times the length ratio; it is 1 for two empty texts. ``is_candidate`` is true if the texts share
        a band. ``distance`` comes from ``EditDistances.within_share`` and is set only for candidates whose distance is
        at most ``max_edit_share`` of the longer text.
        """

        def compare_pair(left: tuple, right: tuple) -> Iterator[tuple]:
            (left_texts, left_fingerprints, left_keys), (
                right_texts,
                right_fingerprints,
                right_keys,
            ) = (left, right)
            is_candidate = [
                not set(left_row.tolist()).isdisjoint(right_row.tolist())
                for left_row, right_row in zip(left_keys, right_keys)
            ]
            distances = _verified_distances(
                left_texts, right_texts, np.flatnonzero(is_candidate), max_edit_share
            )
            return zip(
                _fingerprint_similarity(
                    _decode_fingerprints(left_fingerprints),
                    _decode_fingerprints(right_fingerprints),
                ).tolist(),
                is_candidate,
                distances,
            )

        def compare_batch(*arrays: pa.Array) -> pa.Array:
            left, *right_sides = (
                (*side, self.band_keys(*side, max_edit_share))
                for side in zip(arrays[::2], arrays[1::2])
            )
            comparisons = (compare_pair(left, right) for right in right_sides)
            return pa.array(map(list, zip(*comparisons)), _COMPARISONS_TYPE)

        columns = (
            column
            for text, fingerprint in (reference, *others)
            for column in (sanitise_text(text), fingerprint)
        )
        return chunked_udf(compare_batch, _COMPARISONS_TYPE, 2**24)(*columns)

    def band_keys(
        self, texts: pa.Array, fingerprints: pa.Array, max_edit_share: float
    ) -> list[np.ndarray]:
        """Return the concatenated ``bands`` and ``anchored_bands`` keys for each text."""
        keys = zip(
            self._spanning_keys(fingerprints, max_edit_share),
            self._anchored_keys(texts.to_pylist()),
        )
        return list(map(np.concatenate, keys))

    def _anchored_keys(self, texts: list[str]) -> list[np.ndarray]:
        """Compute band keys that each hash several anchors and the samples of the walks that follow them."""
        shape = NUM_WALKS * self.bands_per_walk, self.anchors_per_band
        probes, coefficients = np.random.default_rng([self.seed, 2]).integers(
            2**64, size=(2, *shape), dtype=np.uint64
        )
        keys = []
        for digests in _hash_anchored_walks(texts, probes, self.seed):
            keys.extend(
                np.einsum("rba,ba->rb", digests, coefficients | 1).view(np.int64)
            )
        return keys

    def _spanning_keys(
        self, fingerprints: pa.Array, max_edit_share: float
    ) -> list[np.ndarray]:
        """Compute band keys that each hash the first in-bounds samples, in a random order shared by all texts.

        A text also gets the keys for double the sample spacing if a longer text within the limit could use it.
        """
        records = _decode_fingerprints(fingerprints)
        rng = np.random.default_rng([self.seed, 1])
        sort_keys = rng.random((NUM_WALKS * self.bands_per_walk, SAMPLES_PER_WALK))
        coefficients = rng.integers(
            2**64, size=(len(sort_keys), self.band_width + 1), dtype=np.uint64
        )
        is_padding = (
            np.arange(SAMPLES_PER_WALK)
            >= np.arange(SAMPLES_PER_WALK + 1)[:, None, None]
        )
        sample_indices = np.argsort(sort_keys + is_padding, axis=2)[
            :, :, : self.band_width
        ]
        sample_indices += (
            SAMPLES_PER_WALK * (np.arange(len(sort_keys)) % NUM_WALKS)[:, None]
        )

        def hash_bands(levels: np.ndarray) -> np.ndarray:
            samples = _downsample(records, levels).reshape(len(records), -1)
            band_samples = samples[
                np.arange(len(records))[:, None, None],
                sample_indices[_steps(records) >> levels],
            ]
            level_salt = np.outer(levels.astype(np.uint64) + 1, coefficients[:, -1])
            return (
                np.einsum("rbw,bw->rb", band_samples, coefficients[:, :-1]) + level_salt
            ).view(np.int64)

        levels = _sampling_levels(_steps(records))
        is_near_next_level = _steps(records) >= (1 - max_edit_share) * (
            SAMPLES_PER_WALK << levels
        )
        keys = np.hstack([hash_bands(levels), hash_bands(levels + 1)])
        return [
            row if use_both_levels else row[: len(sort_keys)]
            for row, use_both_levels in zip(keys, is_near_next_level)
        ]


def _verified_distances(
    left_texts: pa.Array, right_texts: pa.Array, rows: np.ndarray, max_edit_share: float
) -> list[int | None]:
    """Return edit distances for the given rows that are within ``max_edit_share`` of the longer text, else None."""
    edit_distances = EditDistances(
        [*left_texts.take(rows).to_pylist(), *right_texts.take(rows).to_pylist()]
    )
    distances = np.full(len(left_texts), OVER_LIMIT)
    indices = np.arange(len(rows))
    distances[rows] = edit_distances.within_share(
        indices, indices + len(rows), max_edit_share
    )
    return [
        None if distance == OVER_LIMIT else distance for distance in distances.tolist()
    ]


def _hash_anchored_walks(
    texts: list[str], probes: np.ndarray, seed: int
) -> Iterator[np.ndarray]:
    """For each batch of texts, yield a hash of every anchor and the walk after it, indexed by text and probe."""
    advance_table = random_advance_table(seed).T
    for batch_start in range(0, len(texts), _ANCHORED_BATCH_SIZE):
        symbols, positions, digests = _find_anchors(
            texts[batch_start : batch_start + _ANCHORED_BATCH_SIZE], probes
        )
        for step in range(1, _ANCHORED_SAMPLES * _ANCHORED_SPACING + 1):
            positions += advance_table[step].take(symbols.take(positions))
            if step % _ANCHORED_SPACING == 0:
                digests = _mix_bits(digests + symbols.take(positions))
        yield digests


def _find_anchors(
    texts: list[str], probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the symbol buffer for all texts, plus each anchor's end offset and hash, indexed by text and probe.

    Every position in a text is placed on a hash ring. Each probe selects the next entry on the ring as its anchor,
    breaking ties by earliest position.
    """
    sizes = (
        np.array([len(text) for text in texts])
        + _ANCHOR_LENGTH
        + _ANCHORED_SAMPLES * _ANCHORED_SPACING
        + 1
    )
    starts = sizes.cumsum() - sizes
    symbols = _encode_symbols(texts, starts, sizes.sum())
    words = np.ndarray(len(symbols) - _ANCHOR_LENGTH + 1, "<u8", symbols, strides=1)
    positions = np.empty((len(texts), *probes.shape), np.int64)
    probes = probes >> 32 << 32
    for row, (text, start) in enumerate(zip(texts, starts)):
        num_positions = max(len(text) - _ANCHOR_LENGTH, 0) + 1
        hash_ring = np.sort(
            _mix_bits(words[start : start + num_positions]) >> 32 << 32
            | np.arange(num_positions, dtype=np.uint64)
        )
        positions[row] = start + hash_ring.take(
            hash_ring.searchsorted(probes), mode="wrap"
        ).astype(np.uint32)
    return symbols, positions + _ANCHOR_LENGTH, _mix_bits(words[positions])


def _mix_bits(words: np.ndarray) -> np.ndarray:
    words = words * np.uint64(0x9E3779B97F4A7C15)
    return (words ^ words >> 32) * np.uint64(0xBF58476D1CE4E5B9)


def _encode_symbols(texts: list[str], starts: np.ndarray, size: int) -> np.ndarray:
    """Encode the texts into one zero-padded symbol buffer at the given start offsets."""
    symbols = np.zeros(size, np.uint8)
    for text, start in zip(texts, starts):
        symbols[start : start + len(text)] = (
            to_code_points(text) % (_ALPHABET_SIZE - 1) + 1
        )
    return symbols


def _compute_fingerprints(texts: list[str], seed: int) -> Iterator[bytes]:
    lengths = np.array([len(text) for text in texts])
    strip_counts = -(-lengths // _STRIP_LENGTH)
    strip_starts = strip_counts.cumsum() - strip_counts
    symbols = _encode_symbols(
        texts, strip_starts * _STRIP_LENGTH, strip_counts.sum() * _STRIP_LENGTH
    )
    step_counts = _count_walk_steps(
        symbols.reshape(-1, _STRIP_LENGTH), strip_starts, strip_counts, seed
    ).reshape(NUM_WALKS, -1)
    probes = np.random.default_rng([seed, 3]).integers(
        2**64, size=NUM_ANCHORS, dtype=np.uint64
    )
    anchor_digests = (
        np.vstack(list(_hash_anchored_walks(texts, probes, seed))) >> 56
    ).astype(np.uint8)
    for start, length, level, digests in zip(
        strip_starts * _STRIP_LENGTH,
        lengths.tolist(),
        _sampling_levels(2 * lengths),
        anchor_digests,
    ):
        padded_symbols, sample_steps = (
            np.append(symbols[start : start + length], np.uint8(0)),
            np.arange(SAMPLES_PER_WALK) << level,
        )
        positions = [
            walk.cumsum(dtype=np.int64).searchsorted(sample_steps, "right")
            for walk in step_counts[:, start : start + length]
        ]
        yield length.to_bytes(4) + padded_symbols[
            np.array(positions)
        ].tobytes() + digests.tobytes()


def _count_walk_steps(
    symbols: np.ndarray, strip_starts: np.ndarray, strip_counts: np.ndarray, seed: int
) -> np.ndarray:
    """Count the steps each walk spends on each character. Walks start at different offsets in the advance table."""
    next_steps = _next_step_table(seed).ravel()
    step_counts = np.empty((NUM_WALKS, *symbols.shape), np.uint8)
    longest_first = np.argsort(-strip_counts)
    current_steps = np.tile(
        np.arange(0, _PERIOD, _PERIOD // NUM_WALKS)[:, None], len(strip_counts)
    )
    for strip in range(strip_counts.max()):
        rows = (
            strip_starts[longest_first[: np.count_nonzero(strip_counts > strip)]]
            + strip
        )
        offsets = np.tile(symbols[rows].T.astype(np.int64) * _PERIOD, NUM_WALKS)
        arrival_steps = [current_steps[:, : len(rows)].ravel()]
        for offset in offsets:
            arrival_steps.append(next_steps[offset + arrival_steps[-1]])
        elapsed = np.diff(np.array(arrival_steps, np.uint8), axis=0)
        step_counts[:, rows] = elapsed.reshape(_STRIP_LENGTH, NUM_WALKS, -1).transpose(
            1, 2, 0
        )
        current_steps = arrival_steps[-1].reshape(NUM_WALKS, -1)
    return step_counts


def random_advance_table(seed: int) -> np.ndarray:
    """Return the random bits that decide whether a walk advances, indexed by symbol and step."""
    return np.random.default_rng([seed, 0]).integers(
        2, size=(_ALPHABET_SIZE, _PERIOD), dtype=bool
    )


def _next_step_table(seed: int) -> np.ndarray:
    """Return the step at which a walk reaches the next character, indexed by symbol and arrival step."""
    advance_steps = np.where(
        np.tile(random_advance_table(seed), 2),
        np.arange(1, 2 * _PERIOD + 1, dtype=np.int16),
        2 * _PERIOD,
    )
    return (
        np.minimum.accumulate(advance_steps[:, ::-1], axis=1)[:, ::-1][
            :, :_PERIOD
        ].astype(np.int64)
        % _PERIOD
    )


def _decode_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(fingerprints.to_pylist()), _FINGERPRINT_DTYPE)


def _steps(records: np.ndarray) -> np.ndarray:
    """Return the expected walk length, in steps, for each fingerprint."""
    return 2 * records["length"].astype(np.int64)


def _sampling_levels(steps: np.ndarray) -> np.ndarray:
    """Return the smallest level at which samples spaced 2**level steps apart span each walk."""
    return np.searchsorted(SAMPLES_PER_WALK << np.arange(32), steps)


def _downsample(records: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Downsample each fingerprint to the given level, which must be no finer than its own."""
    sample_indices = (
        np.arange(SAMPLES_PER_WALK)
        << (levels - _sampling_levels(_steps(records)))[:, None, None]
    )
    return np.take_along_axis(
        records["samples"], sample_indices % SAMPLES_PER_WALK, axis=2
    ) * (sample_indices < SAMPLES_PER_WALK)


def _fingerprint_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    levels = _sampling_levels(np.maximum(_steps(left), _steps(right)))
    left_samples = _downsample(left, levels)
    right_samples = _downsample(right, levels)
    num_compared = np.count_nonzero(left_samples | right_samples, axis=2)
    walk_similarity = 1 - (
        np.count_nonzero(left_samples != right_samples, axis=2)
        / np.maximum(num_compared, 1)
    ).min(axis=1)
    shorter, longer = np.sort([_steps(left), _steps(right)], axis=0)
    return np.maximum(
        walk_similarity,
        (left["anchored"] == right["anchored"]).mean(axis=1) * shorter / (longer + 1),
    )
