"""Exact edit distances for similar texts, with a running time that depends mostly on the number of edits.

For each successive edit count, the algorithm finds the furthest reachable point on each diagonal of the dynamic
programming (DP) table (Ukkonen, 1985). It is vectorised across pairs and compares characters one machine word at a
time. The cost is quadratic in the number of edits, so a longest common subsequence lower bound prunes pairs before
large edit counts are tried. Long near-duplicates skip the full search: they are split at shared substrings, and the sum
of the chunk distances is enough to show that they are within the limit.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from fraudloom.llm.udfs import to_code_points

OVER_LIMIT = -1

_UNREACHED = -(2**40)
_CELLS_PER_BATCH = 2**15
_SMALL_EDIT_LIMIT = 64
# In characters: the length of the shared substring to split at, the search interval, and the longest chunk to align.
_PHRASE = 16
_PHRASE_SPACING = 256
_LONGEST_PIECE = 2048
# Above roughly this length, chunked alignment is cheaper than full alignment, even for unrelated texts.
_LONG_TEXT = 50_000


class EditDistances:
    """Computes Levenshtein distances, in code points, over a list of texts. Pairs are given as list indices."""

    def __init__(self, texts: Sequence[str]) -> None:
        self._texts = texts
        self._lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self._starts = self._lengths.cumsum() - self._lengths
        code_points = to_code_points("".join([*texts, "\0" * 8]))
        symbols = code_points.astype(np.min_scalar_type(code_points.max()))
        self._per_word = 8 // symbols.itemsize
        # For each offset, the 64-bit word holding the characters that start there.
        self._words = np.ndarray(
            len(symbols) - 7, "<u8", symbols, strides=symbols.itemsize
        ).copy()

    def within_share(
        self, left_ids: np.ndarray, right_ids: np.ndarray, max_edit_share: float
    ) -> np.ndarray:
        """Return each pair's edit count, or ``OVER_LIMIT`` if it exceeds ``max_edit_share`` of the longer text.

        The threshold check is exact. Edit counts are minimal except for very long texts, which are aligned at shared
        substrings and may get a somewhat higher count that is still within the limit.
        """
        max_lengths = np.maximum(self._lengths[left_ids], self._lengths[right_ids])
        limits = (max_edit_share * max_lengths).astype(np.int64)
        edits = limits + 1
        for pair in np.flatnonzero(max_lengths > _LONG_TEXT):
            edits[pair] = _chunked_distance_upper_bound(
                self._texts[left_ids[pair]], self._texts[right_ids[pair]], limits[pair]
            )
        is_unresolved = edits > limits
        edits[is_unresolved] = self.within(
            left_ids[is_unresolved], right_ids[is_unresolved], limits[is_unresolved]
        )
        return edits

    def within(
        self, left_ids: np.ndarray, right_ids: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return each pair's distance, or ``OVER_LIMIT`` if it exceeds the pair's limit."""
        initial_limits = np.minimum(limits, np.maximum(limits // 10, _SMALL_EDIT_LIMIT))
        distances = self._in_batches(left_ids, right_ids, initial_limits)
        passes_length_filter = (
            np.abs(self._lengths[right_ids] - self._lengths[left_ids]) <= limits
        )
        unresolved = np.flatnonzero(
            (distances == OVER_LIMIT) & (initial_limits < limits) & passes_length_filter
        )
        unresolved = unresolved[
            np.fromiter(
                map(self._fewest_edits, left_ids[unresolved], right_ids[unresolved]),
                np.int64,
            )
            <= limits[unresolved]
        ]
        distances[unresolved] = self._in_batches(
            left_ids[unresolved], right_ids[unresolved], limits[unresolved]
        )
        return distances

    def _fewest_edits(self, left_id: int, right_id: int) -> int:
        """Return a lower bound on the distance: the longer length minus the longest common subsequence (LCS) length.

        The LCS is computed on the low byte of each character with a bit-parallel algorithm, which stores a DP row as
        one integer with a bit per character (Hyyrö, 2004).
        """
        starts = self._starts[[left_id, right_id]]
        lengths = self._lengths[[left_id, right_id]]
        prefix_length = self._agreement(
            starts[:1], starts[1:], lengths.min(keepdims=True)
        ).item()
        left, right = (
            self._words[start:end].astype(np.uint8)
            for start, end in zip(starts + prefix_length, starts + lengths)
        )
        match_masks = [0] * 256
        for byte in set(left.tobytes()):
            match_masks[byte] = int.from_bytes(
                np.packbits(left == byte, bitorder="little").tobytes(), "little"
            )
        row = full_mask = (1 << len(left)) - 1
        for byte in right.tobytes():
            matched = row & match_masks[byte]
            row = ((row + matched) | (row ^ matched)) & full_mask
        return max(len(left), len(right)) - (row ^ full_mask).bit_count()

    def _in_batches(
        self, left_ids: np.ndarray, right_ids: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        length_diffs = self._lengths[right_ids] - self._lengths[left_ids]
        shorter_ids, longer_ids = np.where(
            length_diffs >= 0, [left_ids, right_ids], [right_ids, left_ids]
        )
        distances = np.full(len(left_ids), OVER_LIMIT)
        pending = np.lexsort((np.abs(length_diffs), -limits))
        pending = pending[np.abs(length_diffs[pending]) <= limits[pending]]
        while len(pending):
            batch, pending = np.split(
                pending, [_CELLS_PER_BATCH // (limits[pending[0]] + 1) + 1]
            )
            distances[batch] = self._follow_diagonals(
                shorter_ids[batch], longer_ids[batch], limits[batch]
            )
        return distances

    def _follow_diagonals(
        self, left_ids: np.ndarray, right_ids: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Run Ukkonen's diagonal search on a batch of pairs.

        ``frontier`` has a column per unresolved pair and a row per diagonal from which some pair may reach its target.
        """
        distances = np.full(len(left_ids), OVER_LIMIT)
        target_diagonals = self._lengths[right_ids] - self._lengths[left_ids]
        pairs = np.arange(len(left_ids))
        frontier = np.zeros((1, len(left_ids)), np.int64)
        min_diagonal = 0
        for edits in range(limits.max() + 1):
            left = left_ids[pairs]
            right = right_ids[pairs]
            targets = target_diagonals[pairs]
            remaining_edits = limits[pairs] - edits
            low = max(min_diagonal, (targets - remaining_edits).min())
            high = (targets + remaining_edits).max()
            frontier = frontier[low - min_diagonal : high - min_diagonal + 1]
            diagonals = low + np.arange(len(frontier))[:, None]
            ends = np.minimum(self._lengths[left], self._lengths[right] - diagonals)
            frontier = np.minimum(frontier, ends)
            left_offsets = self._starts[left] + frontier
            right_offsets = self._starts[right] + diagonals + frontier
            frontier += self._agreement(
                left_offsets.ravel(), right_offsets.ravel(), (ends - frontier).ravel()
            ).reshape(frontier.shape)
            reached_target = ((diagonals == targets) & (frontier == ends)).any(axis=0)
            distances[pairs[reached_target]] = edits
            is_unresolved = ~reached_target & (remaining_edits > 0)
            if not is_unresolved.any():
                break
            pairs = pairs[is_unresolved]
            min_diagonal = low - 1
            padded = np.full((len(frontier) + 4, len(pairs)), _UNREACHED)
            padded[2:-2] = frontier.compress(is_unresolved, axis=1)
            frontier = np.maximum(padded[:-2], np.maximum(padded[1:-1], padded[2:]) + 1)
        return distances

    def _agreement(
        self,
        left_offsets: np.ndarray,
        right_offsets: np.ndarray,
        max_lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the common prefix length at each pair of offsets, capped at ``max_lengths``.

        Long matches are scanned in windows of increasing size.
        """
        match_lengths = np.minimum(
            self._agreement_in_word(left_offsets, right_offsets), max_lengths
        )
        active = np.flatnonzero(match_lengths == self._per_word)
        window_size = 2
        while len(active):
            window_size = max(min(4 * window_size, _CELLS_PER_BATCH // len(active)), 1)
            lookahead = match_lengths[active, None] + self._per_word * np.arange(
                window_size
            )
            counts = self._agreement_in_word(
                left_offsets[active, None] + lookahead,
                right_offsets[active, None] + lookahead,
            )
            is_word_match = counts == self._per_word
            is_window_match = is_word_match.all(axis=1)
            last_word = np.arange(len(active)), np.where(
                is_window_match, window_size - 1, is_word_match.argmin(axis=1)
            )
            match_lengths[active] = np.minimum(
                lookahead[last_word] + counts[last_word], max_lengths[active]
            )
            active = active[
                is_window_match & (match_lengths[active] < max_lengths[active])
            ]
        return match_lengths

    def _agreement_in_word(
        self, left_offsets: np.ndarray, right_offsets: np.ndarray
    ) -> np.ndarray:
        diff_bits = self._words.take(left_offsets, mode="clip") ^ self._words.take(
            right_offsets, mode="clip"
        )
        return np.bitwise_count(~diff_bits & (diff_bits - 1)) // (64 // self._per_word)


def _chunked_distance_upper_bound(left: str, right: str, limit: int) -> int:
    """Return an upper bound on the distance, or an arbitrary value above ``limit`` if chunked alignment exceeds it."""
    split_points = [(0, 0)]
    for left_offset in range(_PHRASE_SPACING, len(left) - _PHRASE, _PHRASE_SPACING):
        prev_left, prev_right = split_points[-1]
        right_offset = right.find(
            left[left_offset : left_offset + _PHRASE],
            prev_right,
            prev_right + 2 * (left_offset - prev_left) + _PHRASE,
        )
        if right_offset >= 0:
            split_points.append((left_offset, right_offset))
    chunk_pairs = [
        (left[a:b], right[c:d])
        for (a, c), (b, d) in pairwise([*split_points, (len(left), len(right))])
    ]
    sizes = np.array([max(map(len, pair)) for pair in chunk_pairs])
    oversized_cost = sizes[sizes > _LONGEST_PIECE].sum()
    to_align = np.flatnonzero(sizes <= _LONGEST_PIECE)
    if oversized_cost > limit:
        return oversized_cost
    edit_distances = EditDistances([chunk for pair in chunk_pairs for chunk in pair])
    return (
        oversized_cost
        + edit_distances.within(2 * to_align, 2 * to_align + 1, sizes[to_align]).sum()
    )
