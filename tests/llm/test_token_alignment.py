"""Compare token alignment with a brute-force reference that encodes full texts and checks every token pair."""

import hashlib
import os
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fraudloom.llm import queries, token_alignment
from fraudloom.llm.perfect_hash import NOT_FOUND, PerfectHash
from fraudloom.llm.tokenizer_pairs import (
    DEFAULT_A_FILE,
    DEFAULT_B_FILE,
    load_tokenizers,
)
from tests.compare import records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document_table,
    make_documents_df,
    prose,
    store,
    with_conflicting_columns,
)

TOKENIZER_EDGE_CASES = [
    "<|endoftext|> <s> </s> <unk>",
    "it's  12,345.6\n\nnext  é, 漢字 😀.\r\n",
    "a  b \n",
    "...",
    "x .",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *TOKENIZER_EDGE_CASES,
    *(prose(seed, 2) for seed in range(12)),
    prose(0, 2),
    prose(0, 2),
]


@pytest.fixture(scope="module")
def tokenizers():
    return load_tokenizers()


@pytest.fixture(scope="module")
def encode(tokenizers):
    """Return a function that encodes a text by calling both tokenizer libraries directly."""
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    a_tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_A_FILE))
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = SentencePieceProcessor(model_file=str(tokenizer_dir / DEFAULT_B_FILE))

    def encode(text: str | None) -> tuple[list[int], list[int]]:
        if not text or "▁" in text:
            return [], []
        encodings = a_tokenizer.encode(
            " " + text, add_special_tokens=False
        ).ids, b_tokenizer.encode(text)
        for ids, token_bytes in zip(
            encodings, (tokenizers.a_bytes, tokenizers.b_bytes)
        ):
            assert b"".join(token_bytes.take(ids).to_pylist()) == f" {text}".encode()
        return encodings

    return encode


@pytest.fixture(scope="module")
def brute_force(tokenizers, encode):
    def align(text):
        a_ids, b_ids = encode(text)
        a_offsets, b_offsets = (
            [0, *accumulate(len(token_bytes[token].as_py()) for token in ids)]
            for ids, token_bytes in (
                (a_ids, tokenizers.a_bytes),
                (b_ids, tokenizers.b_bytes),
            )
        )
        shared_offsets = sorted({*a_offsets} & {*b_offsets})
        links = [
            (i, j, sum(offset <= a_start for offset in shared_offsets) - 1)
            for i, (a_start, a_end) in enumerate(pairwise(a_offsets))
            for j, (b_start, b_end) in enumerate(pairwise(b_offsets))
            if a_start < b_end and b_start < a_end
        ]
        encodings = ((a_ids, a_offsets), (b_ids, b_offsets))
        groups = [
            "|".join(
                ",".join(map(str, ids[offsets.index(start) : offsets.index(end)]))
                for ids, offsets in encodings
            )
            for start, end in pairwise(shared_offsets)
        ]
        return a_ids, b_ids, links, groups

    def brute_force(texts) -> tuple[list[tuple], list[tuple]]:
        alignments = list(map(align, texts))
        counts = Counter(
            pair
            for a, b, links, _ in alignments
            for pair in {(a[i], b[j]) for i, j, _ in links}
        )
        max_count = {a_id: count for (a_id, _), count in reversed(counts.most_common())}
        details, summaries = [], []
        for doc_id, (a, b, links, groups) in enumerate(alignments):
            links = [
                (i, j, group, counts[a[i], b[j]], counts[a[i], b[j]] == max_count[a[i]])
                for i, j, group in links
            ]
            digest = (
                hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
            )
            sums = sum(link[4] for link in links), sum(link[3] for link in links)
            details.append((doc_id, a, b, links))
            summaries.append(
                (doc_id, len(a), len(b), len(groups), len(links), *sums, digest)
            )
        return details, summaries

    return brute_force


@pytest.mark.parametrize("size", [0, 1, 65, 50_000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(size):
    candidates = np.random.default_rng(size).permutation(4 * size + 9) << 20
    keys = candidates[:size]
    unknown_keys = candidates[size:]
    perfect_hash = PerfectHash.of(np.tile(keys, 2))
    assert sorted(perfect_hash.find(keys)) == list(range(size))
    assert set(perfect_hash.find(unknown_keys)) == {NOT_FOUND}
    assert perfect_hash.words.nbytes + perfect_hash.ranks.nbytes <= size + 200


def test_chunked_encoding_matches_full_text_encoding(tokenizers, encode, data_root):
    rng = Random(3)
    parts = [
        *" \n.,'\t\r!?é漢😀 \u0085　\x1c7",
        "  ",
        "\n\n",
        "the",
        "'s",
        "'ll",
        "ing",
        "ß",
        "́",
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(5000)
    ] + TEXTS
    texts += pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    a_ids, b_ids = tokenizers.encode(pa.array(["skipped", *texts])[1:])
    assert list(zip(a_ids.to_pylist(), b_ids.to_pylist())) == list(map(encode, texts))


@pytest.mark.parametrize("max_pairs", [token_alignment.MAX_PAIRS, 150])
def test_links_counts_and_summaries_match_brute_force(
    spark, tokenizers, brute_force, max_pairs
):
    corpus = (
        with_conflicting_columns(make_documents_df(spark, TEXTS))
        .withColumnRenamed("size", "result")
        .repartition(3)
    )
    details, summaries = brute_force(TEXTS)
    assert (
        len({(a[link[0]], b[link[1]]) for _, a, b, links in details for link in links})
        > 150
    )
    assert (
        sorted(records(token_alignment.align_documents(corpus, tokenizers, max_pairs)))
        == details
    )
    assert (
        sorted(
            records(token_alignment.summarise_alignments(corpus, tokenizers, max_pairs))
        )
        == summaries
    )


def test_translation_table_matches_brute_force(spark, tokenizers, brute_force):
    details, _ = brute_force(TEXTS)
    pairs = {
        (a[i], b[j], count, is_best)
        for _, a, b, links in details
        for i, j, _, count, is_best in links
    }
    totals = Counter()
    for a_id, _, count, _ in pairs:
        totals[a_id] += count
    table = token_alignment.build_translation_table(
        make_documents_df(spark, TEXTS), tokenizers, max_pairs=len(pairs) - 1
    )
    assert sorted(records(table)) == sorted(
        (*pair, pair[2] / totals[pair[0]]) for pair in pairs
    )
    assert token_alignment.build_translation_table(
        make_documents_df(spark, [None]), tokenizers
    ).isEmpty()


def test_long_document_is_fully_aligned_and_counted_once(spark, tmp_path, encode):
    text = " ".join(["unbelievably"] * 300_000)
    data_dir = store(
        tmp_path,
        "documents",
        document_table([(None, text, None), (None, "unbelievably", None)]),
    )
    short_doc, long_doc = sorted(
        queries.token_alignments(spark, data_dir).collect(), key=lambda row: row.n_a
    )
    assert (short_doc.n_a, short_doc.n_b) == tuple(map(len, encode("unbelievably")))
    assert short_doc.count_sum == 2 * short_doc.n_links
    assert long_doc[1:7] == tuple(300_000 * value for value in short_doc[1:7])


def test_empty_table_and_invalid_utf8_produce_no_tokens(spark, tokenizers, tmp_path):
    assert (
        queries.token_alignments(
            spark, store(tmp_path, "documents", document_table([]))
        ).collect()
        == []
    )
    # These bytes are deliberately not UTF-8.
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS STRING) AS text")
    assert records(token_alignment.summarise_alignments(invalid_df, tokenizers)) == [
        (1, 0, 0, 0, 0, 0, 0, "")
    ]


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizers(
            a_file=os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
