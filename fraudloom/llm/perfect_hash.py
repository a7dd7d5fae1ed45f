"""A minimal perfect hash that maps n distinct keys to the indices 0 to n - 1, using about one byte per key.

Keys are hashed into a bit array with two bits per key. Keys without a collision set their bit, and colliding keys move
on to the next, smaller level. A key's index is its rank, the number of set bits before its own (Limasset et al., "Fast
and scalable minimal perfect hashing for massive key sets", 2017).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

NOT_FOUND = -1

_WORD_BITS = 64
# The increment and the multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


class PerfectHash(NamedTuple):
    """The concatenated bit arrays of all levels, plus the ``keys`` in index order for verifying lookups."""

    level_sizes: tuple[int, ...]
    words: np.ndarray
    ranks: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash over the distinct 64-bit integer keys. Input order does not matter."""
        keys = np.unique(keys)
        levels, pending = [], keys
        while len(pending):
            size = _WORD_BITS * -(-2 * len(pending) // _WORD_BITS)
            positions = _hash_positions(pending, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            pending = pending[~levels[-1][positions]]
        words = np.packbits(
            np.concatenate([np.empty(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        popcounts = np.bitwise_count(words).astype(np.int64)
        perfect_hash = cls(
            tuple(map(len, levels)),
            words,
            np.cumsum(popcounts) - popcounts,
            np.empty_like(keys),
        )
        perfect_hash.keys[perfect_hash._unverified(keys)] = keys
        return perfect_hash

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index, or ``NOT_FOUND``. Unknown keys can hash to a valid index, so hits are verified."""
        indices = self._unverified(keys)
        hits = np.flatnonzero(indices != NOT_FOUND)
        indices[hits[self.keys[indices[hits]] != keys[hits]]] = NOT_FOUND
        return indices

    def _unverified(self, keys: np.ndarray) -> np.ndarray:
        indices = np.full(len(keys), NOT_FOUND)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.level_sizes):
            word_index, shift = np.divmod(
                offset + _hash_positions(keys[pending], level, size), _WORD_BITS
            )
            bits = self.words[word_index]
            mask = np.uint64(1) << shift.astype(np.uint64)
            is_set = bits & mask != 0
            indices[pending[is_set]] = (
                self.ranks[word_index] + np.bitwise_count(bits & (mask - 1))
            )[is_set]
            pending, offset = pending[~is_set], offset + size
        return indices


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = keys.astype(np.uint64) + np.uint64((level + 1) * _STEP % 2**64)
    mixed = (mixed ^ mixed >> 30) * np.uint64(_FIRST_MIX)
    mixed = (mixed ^ mixed >> 27) * np.uint64(_SECOND_MIX)
    return ((mixed ^ mixed >> 31) % size).astype(np.int64)
