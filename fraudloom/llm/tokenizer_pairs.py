"""Encoding the same bytes by a byte-level BPE tokenizer (A) and by a SentencePiece model (B).

Both see a space and then the text, and the strings of special tokens are plain text. Most of a corpus is the same words
again, so texts are cut where neither tokenizer could join the two sides, and each distinct stretch is encoded once.
"""

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

DEFAULT_A_FILE = "byte_bpe_50k.json"
DEFAULT_B_FILE = "piece_bpe_32k.model"

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# A stretch may begin with one of these bytes.
_SEGMENT_START_BYTES = b" \n.,"
_SEGMENTS_PER_BATCH = 10_000


class TokenizerPair(NamedTuple):
    """Both tokenizers, the bytes of each of their tokens, and between which two bytes a text may be cut."""

    a: Tokenizer
    b: SentencePieceProcessor
    a_bytes: pa.Array
    b_bytes: pa.Array
    may_cut: np.ndarray

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Each text's A ids and B ids. Both are empty if it is null or empty, or if either would change its bytes."""
        spaced = pc.binary_join_element_wise(
            "", texts.cast(pa.string()), pc.if_else(pc.equal(texts, ""), "", " ")
        )
        stretches, bounds = self._cut(spaced.fill_null(""))
        coded = stretches.dictionary_encode()
        distinct = coded.dictionary
        a_ids, b_ids = self._encode_each(distinct)
        is_kept = pc.and_(
            _is_lossless_encoding(a_ids, self.a_bytes, distinct),
            _is_lossless_encoding(b_ids, self.b_bytes, distinct),
        )
        uses = coded.indices.to_numpy()
        if is_kept.false_count:
            changed = np.flatnonzero(~is_kept.to_numpy(zero_copy_only=False)[uses])
            is_whole = np.diff(np.searchsorted(changed, bounds)) == 0
            uses = uses[np.repeat(is_whole, np.diff(bounds))]
            bounds = np.insert(np.cumsum(np.diff(bounds) * is_whole), 0, 0)
        return _concat_token_ids(a_ids.take(uses), bounds), _concat_token_ids(
            b_ids.take(uses), bounds
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All stretches of all texts, and the index at which those of each text start and the last ones end.

        How A splits white space depends on what follows it, so no cut comes after a character that may be white space.
        """
        starts = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1)
        data = np.frombuffer(texts.buffers()[2], np.uint8, starts[-1])
        opens = np.zeros(len(data) + 1, bool)
        opens[2:-1] = self.may_cut[data[1:-1].astype(np.uint16) << 8 | data[2:]]
        # The characters of two bytes from U+00C0 on include no white space.
        opens[2:-1] &= (data[1:-1] < 0x80) | ((data[:-2] >= 0xC3) & (data[:-2] < 0xE0))
        opens[starts] = True
        cuts = np.flatnonzero(opens).astype(np.int32)
        stretches = pa.StringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts), texts.buffers()[2]
        )
        return stretches, np.searchsorted(cuts, starts)

    def _encode_each(self, stretches: pa.Array) -> tuple[pa.Array, pa.Array]:
        # A task has one core, and the tokenizer would start a thread for each core of the machine.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        a_ids = [pa.array([], TOKEN_IDS_TYPE)]
        b_ids = [pa.array([], TOKEN_IDS_TYPE)]
        for start in range(0, len(stretches), _SEGMENTS_PER_BATCH):
            some = (
                stretches[start : start + _SEGMENTS_PER_BATCH]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            a_ids.append(
                pa.array(
                    [
                        own.ids
                        for own in self.a.encode_batch_fast(
                            some, add_special_tokens=False
                        )
                    ],
                    TOKEN_IDS_TYPE,
                )
            )
            # B puts a space in front of whatever it is given. A line break keeps that apart, and both are dropped.
            shielded = self.b.encode(
                ["\n" + stretch for stretch in some], num_threads=1
            )
            b_ids.append(pc.list_slice(pa.array(shielded, TOKEN_IDS_TYPE), 2))
        return pa.concat_arrays(a_ids), pa.concat_arrays(b_ids)


def load_tokenizers(
    a_file: str | None = None, b_file: str | None = None
) -> TokenizerPair:
    """Read both tokenizers, by default from the folder in ``TOKENIZER_DIR``. Executors do not need the files."""
    a_file = str(a_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_A_FILE))
    b_file = str(b_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_B_FILE))
    stored = Tokenizer.from_file(a_file)
    b = SentencePieceProcessor(model_file=b_file)
    if stored.normalizer is not None or not isinstance(stored.pre_tokenizer, ByteLevel):
        raise ValueError(f"{a_file} is not a plain byte-level tokenizer")
    a_bytes = _decode_byte_level_tokens(stored)
    b_bytes = [_piece_bytes(b, index) for index in range(b.get_piece_size())]
    if b.normalize("a  b ") != "▁a▁▁b▁" or {
        token for token in b_bytes if b"\n" in token
    } != {b"\n"}:
        raise ValueError(
            f"{b_file} must add one space in front, keep all others and never merge a line break"
        )
    # Only the model is taken over, so that no special token is recognised.
    a = Tokenizer(stored.model)
    a.pre_tokenizer = ByteLevel(
        add_prefix_space=False, use_regex=stored.pre_tokenizer.use_regex
    )

    may_cut = np.zeros((256, 256), bool)
    may_cut[ord("!") :, list(_SEGMENT_START_BYTES)] = True
    for pair in {pair for token in a_bytes + b_bytes for pair in zip(token, token[1:])}:
        may_cut[pair] = False
    return TokenizerPair(a, b, pa.array(a_bytes), pa.array(b_bytes), may_cut.ravel())


def _decode_byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """A byte is spelled as the character of its value if that is visible; the others follow in order from U+0100."""
    alphabet = sorted(map(ord, ByteLevel.alphabet()))
    visible = [point for point in alphabet if point < 256]
    values = dict(
        zip(alphabet, visible + sorted(set(range(256)) - set(visible)), strict=True)
    )
    entries = map(
        tokenizer.id_to_token, range(tokenizer.get_vocab_size(with_added_tokens=False))
    )
    return [entry.translate(values).encode("latin-1") for entry in entries]


def _piece_bytes(model: SentencePieceProcessor, index: int) -> bytes:
    piece = model.id_to_piece(index)
    return (
        bytes([int(piece[1:-1], 16)])
        if model.is_byte(index)
        else piece.replace("▁", " ").encode()
    )


def _is_lossless_encoding(
    ids: pa.Array, token_bytes: pa.Array, texts: pa.Array
) -> pa.Array:
    tokens = pa.ListArray.from_arrays(ids.offsets, token_bytes.take(ids.values))
    return pc.equal(pc.binary_join(tokens, b""), texts.cast(pa.binary()))


def _concat_token_ids(ids: pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(ids.offsets.take(bounds), ids.values)
