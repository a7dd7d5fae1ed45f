"""SentencePiece BPE encoding with seeded merge dropout, and lossless decoding.

Each text is first split into characters. A priority queue holds every adjacent pair that can merge into a piece,
ordered by highest score, then leftmost position. A dequeued candidate is skipped if the hash of the seed, row key,
position and piece falls below the dropout rate (Provilkov et al., "BPE-Dropout", 2020). Segmentation therefore varies
by row, position and seed, but is deterministic across task retries. Without dropout, the ids match SentencePiece's.

A merge cannot span two characters that are never adjacent within a piece. Texts are split at these boundaries into
short segments, each with its own queue, and NumPy advances thousands of queues per vectorised step. No shuffle is
required.

Null text encodes to null and empty text to an empty array. Out-of-vocabulary characters use byte fallback, as does a
literal "▁", which SentencePiece itself would convert to a space. Empty input produces an empty result.
"""

import heapq
import os
import sys
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fraudloom.llm.udfs import chunked_udf, to_code_points

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
DROPOUT = 0.1

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ENCODING_CHUNK_BYTES = 2**18
_SPACE_MARK = "▁"
_NULL_ID = -1
# Segments are bucketed by length and merged in batches. Those longer than the widest bucket each use their own heap.
_BUCKET_WIDTHS = (2, 4, 6, 8, 12, 16, 32, 64)
_MAX_BUCKET_WIDTH = _BUCKET_WIDTHS[-1]
_NO_MERGE_RANK = 2**30
_UINT64_MASK = 2**64 - 1
# The increment and the multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


class Vocabulary(NamedTuple):
    """Lookup tables for a BPE model. Their size depends only on the model."""

    piece_bytes: pa.Array
    lengths: np.ndarray
    priorities: np.ndarray
    character_ids: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    pairs: pd.Index
    pair_pieces: np.ndarray
    prefix: str

    def find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return indices into ``pairs`` and ``pair_pieces``. Missing pairs get -1, the latter's ``_NULL_ID`` entry."""
        return self.pairs.get_indexer(left * len(self.piece_bytes) + right)


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a BPE model, by default from the ``TOKENIZER_DIR`` directory. Executors do not need the file.

    Raises ``ValueError`` if the model normalises text or lacks byte fallback, since decoding would be lossy.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    model = SentencePieceProcessor(model_file=str(path))
    size = model.get_piece_size()
    pieces = model.id_to_piece(list(range(size)))
    bytes_by_id = {
        index: int(pieces[index][1:-1], 16)
        for index in range(size)
        if model.is_byte(index)
    }
    probe = "  Ａ  ﬁ\t"
    if len(bytes_by_id) != 256 or model.decode(model.encode(probe)) != probe:
        raise ValueError(
            f"{path} is not a lossless model: it needs byte fallback and no normalisation"
        )
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    ids = {
        pieces[i].replace(_SPACE_MARK, " "): i
        for i in range(size)
        if not any(check(i) for check in special_checks)
    }

    piece_bytes = [
        bytes([bytes_by_id[index]]) if index in bytes_by_id else b""
        for index in range(size)
    ]
    lengths = np.ones(size, np.int64)
    character_ids = np.full(sys.maxunicode + 1, model.unk_id(), np.int32)
    for piece, index in ids.items():
        piece_bytes[index], lengths[index] = piece.encode(), len(piece)
        if len(piece) == 1:
            character_ids[ord(piece)] = index
    # Index every two-way split of a piece and every pair of adjacent characters within it.
    pairs = {
        ids[left] * size + ids[right]: ids.get(left + right, _NULL_ID)
        for piece in ids
        for split in range(1, len(piece))
        for left, right in (
            (piece[:split], piece[split:]),
            (piece[split - 1], piece[split]),
        )
        if left in ids and right in ids
    }
    ranks = np.unique(
        -np.array(model.get_score(list(range(size)))), return_inverse=True
    )[1]
    return Vocabulary(
        piece_bytes=pa.array(piece_bytes, pa.binary()),
        lengths=lengths,
        priorities=np.append(ranks * _MAX_BUCKET_WIDTH, _NO_MERGE_RANK).astype(
            np.int32
        ),
        character_ids=character_ids,
        byte_ids=np.array(sorted(bytes_by_id, key=bytes_by_id.get)),
        unknown_id=model.unk_id(),
        pairs=pd.Index(list(pairs)),
        pair_pieces=np.array([*pairs.values(), _NULL_ID]),
        prefix=" " if model.normalize("a").startswith(_SPACE_MARK) else "",
    )


def encode(
    text: Column,
    key: Column,
    vocabulary: Vocabulary,
    dropout: float = DROPOUT,
    seed: int = 0,
) -> Column:
    """Encode each full text as piece ids. Rows with the same text and ``key``, including null, get the same ids."""
    udf = chunked_udf(
        partial(_encode_batch, vocabulary, _dropout_threshold(dropout)),
        _TOKEN_IDS_TYPE,
        _ENCODING_CHUNK_BYTES,
    )
    return udf(F.make_valid_utf8(text), F.xxhash64(F.lit(seed), key))


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode each array of ids to text, ignoring control pieces, null ids and out-of-vocabulary ids."""
    return chunked_udf(partial(_decode_batch, vocabulary), pa.string())(ids)


def round_trip(
    text: Column,
    key: Column,
    vocabulary: Vocabulary,
    dropout: float = DROPOUT,
    seed: int = 0,
) -> Column:
    """Encode and decode in a single Python worker, returning a struct of ``token_ids`` and ``decoded``."""
    skip_bound = _dropout_threshold(dropout)
    result_type = pa.struct({"token_ids": _TOKEN_IDS_TYPE, "decoded": pa.string()})

    def encode_and_decode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        ids = _encode_batch(vocabulary, skip_bound, texts, keys)
        return pa.StructArray.from_arrays(
            [ids, _decode_batch(vocabulary, ids)], fields=list(result_type)
        )

    udf = chunked_udf(encode_and_decode, result_type, _ENCODING_CHUNK_BYTES)
    return udf(F.make_valid_utf8(text), F.xxhash64(F.lit(seed), key))


def _dropout_threshold(dropout: float) -> int:
    if not 0 <= dropout <= 1:
        raise ValueError(f"dropout must lie between 0 and 1, not {dropout}")
    return round(dropout * 2**32)


def _encode_batch(
    vocabulary: Vocabulary, skip_bound: int, texts: pa.Array, keys: pa.Array
) -> pa.Array:
    prefixed_texts = [
        vocabulary.prefix + text if text else "" for text in texts.to_pylist()
    ]
    ids, offsets = _Segmentation(
        vocabulary, prefixed_texts, keys.to_numpy().view(np.uint64), skip_bound
    ).run()
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), ids.astype(np.int32), mask=texts.is_null()
    )


def _decode_batch(vocabulary: Vocabulary, rows: pa.Array) -> pa.Array:
    ids = rows.flatten().fill_null(_NULL_ID).to_numpy()
    valid_ids = np.where(
        (ids >= 0) & (ids < len(vocabulary.piece_bytes)), ids, vocabulary.unknown_id
    )
    offsets = np.append(
        0, rows.value_lengths().fill_null(0).to_numpy().cumsum()
    ).astype(np.int32)
    text_bytes = pc.binary_join(
        pa.ListArray.from_arrays(offsets, vocabulary.piece_bytes.take(valid_ids)), b""
    )
    texts = [
        data.decode(errors="replace").removeprefix(vocabulary.prefix)
        for data in text_bytes.to_pylist()
    ]
    return pa.array(
        texts, pa.string(), mask=rows.is_null().to_numpy(zero_copy_only=False)
    )


class _Segmentation:
    """BPE merge state for a batch of concatenated texts, stored in arrays indexed by character position.

    ``symbols`` holds the piece starting at each position, ``previous`` the start of the preceding piece, and
    ``proposals`` the candidate piece formed by merging with the next one.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        texts: list[str],
        keys: np.ndarray,
        skip_bound: int,
    ) -> None:
        self.vocabulary = vocabulary
        self.skip_bound = skip_bound
        self.points = to_code_points("".join(texts))
        self.bounds = np.cumsum([0, *map(len, texts)])
        positions = np.arange(len(self.points))
        base_rng_states = keys - self.bounds[:-1].view(np.uint64) * _STEP
        self.draws = (
            base_rng_states.repeat(np.diff(self.bounds))
            + positions.view(np.uint64) * _STEP
        )
        self.symbols = vocabulary.character_ids.take(self.points).astype(np.int64)
        self.previous = positions - 1
        self.proposals = np.full(len(positions), _NULL_ID)

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges and return the flattened piece ids with the offsets that delimit each text."""
        pair_indices = self.vocabulary.find_pairs(self.symbols[:-1], self.symbols[1:])
        self.proposals[:-1] = self.vocabulary.pair_pieces[pair_indices]
        is_boundary = np.ones(len(self.points) + 1, bool)
        is_boundary[1:-1] = pair_indices < 0
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        starts, ends = boundaries[:-1], boundaries[1:]
        for previous_width, width in zip((1, *_BUCKET_WIDTHS), _BUCKET_WIDTHS):
            in_bucket = (ends - starts > previous_width) & (ends - starts <= width)
            self._merge_together(starts[in_bucket], ends[in_bucket], width)
        for segment in np.flatnonzero(ends - starts > _MAX_BUCKET_WIDTH):
            self._merge_alone(starts.item(segment), ends.item(segment))
        return self._ids()

    def _is_kept(
        self, rng_state: np.ndarray | int, piece: np.ndarray | int
    ) -> np.ndarray | bool:
        hash_value = (rng_state ^ (rng_state >> 30) ^ piece) * _FIRST_MIX & _UINT64_MASK
        hash_value = (hash_value ^ (hash_value >> 27)) * _SECOND_MIX & _UINT64_MASK
        return hash_value >> 32 >= self.skip_bound

    def _merge_together(self, starts: np.ndarray, ends: np.ndarray, width: int) -> None:
        """Apply merges to a batch of short segments. Each queue is a matrix column of priority + position values."""
        vocabulary = self.vocabulary
        symbols = self.symbols
        positions = np.arange(width, dtype=np.int32)[:, None]
        queues = (
            vocabulary.priorities[self.proposals.take(starts + positions, mode="clip")]
            + positions
        )
        queues[starts + positions >= ends - 1] = _NO_MERGE_RANK

        def enqueue_merges(
            segment: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> None:
            piece = vocabulary.pair_pieces[
                vocabulary.find_pairs(symbols[left], symbols[right])
            ]
            position = left - starts[segment]
            self.proposals[left], self.previous[right] = piece, left
            queues[position, segment] = vocabulary.priorities[piece] + position

        while len(
            segment := np.flatnonzero(
                (queue_heads := queues.min(axis=0)) < _NO_MERGE_RANK
            )
        ):
            position = queue_heads[segment] & (_MAX_BUCKET_WIDTH - 1)
            queues[position, segment] = _NO_MERGE_RANK
            left = starts[segment] + position
            keep_mask = self._is_kept(
                self.draws[left], self.proposals[left].view(np.uint64)
            )
            segment, left = segment[keep_mask], left[keep_mask]
            piece, start = self.proposals[left], starts[segment]
            right, next_start = (
                left + vocabulary.lengths[symbols[left]],
                left + vocabulary.lengths[piece],
            )
            symbols[left], symbols[right] = piece, _NULL_ID
            queues[right - start, segment] = _NO_MERGE_RANK
            with_next = np.flatnonzero(next_start < ends[segment])
            with_previous = np.flatnonzero(left > start)
            enqueue_merges(segment[with_next], left[with_next], next_start[with_next])
            enqueue_merges(
                segment[with_previous],
                self.previous[left[with_previous]],
                left[with_previous],
            )

    def _merge_alone(self, start: int, end: int) -> None:
        """Apply merges to one long segment using a heap. An entry is stale once its position's candidate changes."""
        vocabulary = self.vocabulary
        symbols = self.symbols
        heap = []

        def enqueue_merge(left: int, right: int) -> None:
            pair = symbols.item(left) * len(vocabulary.piece_bytes) + symbols.item(
                right
            )
            piece = vocabulary.pair_pieces.item(
                vocabulary.pairs.get_loc(pair) if pair in vocabulary.pairs else -1
            )
            self.proposals[left], self.previous[right] = piece, left
            if piece != _NULL_ID:
                heapq.heappush(heap, (vocabulary.priorities.item(piece), left, piece))

        for position in range(start, end - 1):
            enqueue_merge(position, position + 1)
        while heap:
            _, left, piece = heapq.heappop(heap)
            if self.proposals[left] == piece and self._is_kept(
                self.draws.item(left), piece
            ):
                right, next_start = left + vocabulary.lengths.item(
                    symbols[left]
                ), left + vocabulary.lengths.item(piece)
                symbols[left], symbols[right], self.proposals[right] = (
                    piece,
                    _NULL_ID,
                    _NULL_ID,
                )
                if next_start < end:
                    enqueue_merge(left, next_start)
                if left > start:
                    enqueue_merge(self.previous.item(left), left)

    def _ids(self) -> tuple[np.ndarray, np.ndarray]:
        unknown_positions = np.flatnonzero(self.symbols == self.vocabulary.unknown_id)
        unknown_code_points = self.points[unknown_positions]
        counts = (self.symbols != _NULL_ID).astype(np.int64)
        counts[unknown_positions] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_code_points, side="right"
        )
        ids = self.symbols.repeat(counts)
        fallback_bytes = np.frombuffer(
            unknown_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == self.vocabulary.unknown_id] = self.vocabulary.byte_ids[
            fallback_bytes
        ]
        return ids, np.append(0, counts.cumsum())[self.bounds]
