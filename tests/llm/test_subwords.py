import hashlib
import os
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fraudloom.llm import queries, subwords
from tests.compare import records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document_table,
    make_documents_df,
    collect_in_id_order,
    prose,
    store,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return subwords.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], subwords.DEFAULT_MODEL_FILE))
    )


def make_random_texts(count: int, length: int) -> list[str]:
    rng = Random(0)
    parts = [
        "the",
        "in",
        "e",
        "r",
        "tion",
        " ",
        "    ",
        "\n",
        "==",
        "é",
        "😀",
        "<s>",
        "<0x41>",
        "12",
        "ж",
    ]
    return [
        "".join(rng.choices(parts[: rng.choice((5, 15))], k=length))
        for _ in range(count)
    ]


def collect_token_ids(df, vocabulary, **options) -> list:
    ids = subwords.encode(F.col("text"), F.col("doc_id"), vocabulary, **options)
    return collect_in_id_order(df.withColumn("ids", ids), "ids")


def reference_bpe_encode(
    text: str, key: int, dropout: float, tokenizer: SentencePieceProcessor
) -> list[int]:
    """Encode with naive BPE-dropout, rescanning the whole text for candidate pairs before each merge."""

    def is_merge_kept(offset: int, piece_id: int) -> bool:
        state = (key + offset * 0x9E3779B97F4A7C15) % 2**64
        mixed = (state ^ state >> 30 ^ piece_id) * 0xBF58476D1CE4E5B9 % 2**64
        return (mixed ^ mixed >> 27) * 0x94D049BB133111EB % 2**64 >> 32 >= round(
            dropout * 2**32
        )

    symbols = list(enumerate("▁" + text.replace(" ", "▁")))
    while candidates := [
        (-tokenizer.get_score(piece_id), index)
        for index, ((offset, left), (_, right)) in enumerate(zip(symbols, symbols[1:]))
        if (piece_id := tokenizer.piece_to_id(left + right))
        > tokenizer.piece_to_id("<0xFF>")
        and is_merge_kept(offset, piece_id)
    ]:
        index = min(candidates)[1]
        symbols[index : index + 2] = [
            (symbols[index][0], symbols[index][1] + symbols[index + 1][1])
        ]
    pieces_by_symbol = (
        [s] if tokenizer.piece_to_id(s) else [f"<0x{byte:02X}>" for byte in s.encode()]
        for _, s in symbols
    )
    return [
        tokenizer.piece_to_id(piece) for pieces in pieces_by_symbol for piece in pieces
    ]


def test_token_ids_match_sentencepiece_without_dropout(
    spark, vocabulary, library, data_root
):
    texts = pq.read_table(data_root / "sf0.001/documents.parquet")[
        "text"
    ].to_pylist() + make_random_texts(200, 60)
    texts += [text for text in EDGE_CASE_TEXTS if text is not None and "▁" not in text]
    assert collect_token_ids(
        make_documents_df(spark, texts), vocabulary, dropout=0
    ) == library.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_bpe_dropout_matches_reference(spark, vocabulary, library, dropout):
    texts = [prose(1, 1), *make_random_texts(20, 40)]
    df = make_documents_df(spark, texts)
    keys = collect_in_id_order(
        df.withColumn("key", F.xxhash64(F.lit(7), "doc_id")), "key"
    )
    expected = [
        reference_bpe_encode(text, key, dropout, library)
        for text, key in zip(texts, keys)
    ]
    assert (
        collect_token_ids(df.repartition(3), vocabulary, dropout=dropout, seed=7)
        == expected
    )
    assert library.decode(expected) == texts


def test_segmentation_varies_only_with_key_and_seed(spark, vocabulary):
    df = make_documents_df(spark, [prose(1)] * 2)
    baseline_ids, same_key_ids, other_key_ids, _ = collect_token_ids(
        df.union(df), vocabulary
    )
    assert baseline_ids == same_key_ids != other_key_ids
    assert collect_token_ids(df, vocabulary, seed=1)[0] != baseline_ids


def test_encode_decode_round_trip_preserves_text(spark):
    texts = [*EDGE_CASE_TEXTS, "▁", " ▁ ", prose(2, 5000), *make_random_texts(50, 100)]
    encoded_df = queries.encoded_documents(
        with_conflicting_columns(make_documents_df(spark, texts))
    )
    assert collect_in_id_order(encoded_df, "round_trip") == [True] * len(texts)
    assert collect_in_id_order(encoded_df.filter("doc_id < 2"), "token_ids") == [
        None,
        [],
    ]


def test_decode_skips_control_and_invalid_token_ids(spark, vocabulary, library):
    ids = [
        library.bos_id(),
        *library.encode("fine"),
        None,
        -5,
        10**6,
        library.piece_to_id("<0xFF>"),
    ]
    df = spark.createDataFrame([(ids,), (None,), ([],)], "ids array<int>")
    assert records(df.select(subwords.decode(F.col("ids"), vocabulary))) == [
        ("fine�",),
        (None,),
        ("",),
    ]


@pytest.mark.parametrize("texts", [[], [None], [""]])
def test_empty_or_null_input_has_no_tokens(spark, texts):
    assert records(
        queries.encoded_documents(make_documents_df(spark, texts)), "n_tokens"
    ) == [(0,)] * len(texts)


@pytest.mark.parametrize("texts", [[], [*EDGE_CASE_TEXTS, prose(0, 500)]], ids=len)
def test_every_stored_row_is_encoded_and_decodes_to_original_text(
    spark, tmp_path, texts
):
    rows = [(doc_id or None, text, None) for doc_id, text in enumerate(texts)] * 2
    encoded = queries.subword_encodings(
        spark, store(tmp_path, "documents", document_table(rows))
    ).collect()
    assert len(encoded) == len(rows)
    for row in encoded:
        text = texts[row.doc_id or 0]
        assert row.round_trip and row.n_tokens == len(row.token_ids or ())
        assert row.decoded_sha256 == (
            None if text is None else hashlib.sha256(text.encode()).hexdigest()
        )
