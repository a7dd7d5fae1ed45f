"""Detect secrets in text using three fixed patterns and a compression-based novelty score.

A candidate is a string in a sensitive context: in the same line or list as a cue word such as "password" or "bearer" or
shortly after one, in URL credentials, after a well-known token prefix, or inside a private key block. Its novelty is
the number of bytes it adds to its zstandard-compressed context, with the compressor primed on an identifier dictionary.
Names and placeholders compress well because they repeat the dictionary or nearby code. Random strings cost about six
bits per character and are reported. Words that zstandard has not seen compress just as poorly, so a candidate that
could be plain words must also meet the threshold under a letter bigram model of the dictionary and context. It must
also be in a value position, so that "session" or "key" in a sentence does not flag the words around it.

The scan needs no shuffle; only identifier word counts are aggregated. Rows are scanned independently, so duplicate rows
produce duplicate results, and null or empty text has no findings. Texts are never truncated, and an empty table
produces an empty result.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.llm.spans import (
    SPANS_TYPE,
    Span,
    build_coverage_mask,
    sort_spans,
    redacted,
    with_text,
)
from fraudloom.llm.udfs import map_texts

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "novel")

MIN_NOVELTY = 0.62
MIN_NOVEL_BYTES = 8
MIN_ASSIGNED_CHARACTERS = 6
CONTEXT_CHARACTERS = 256
CUE_DISTANCE = 48
# A candidate with the entropy of this many random characters is a secret, regardless of padding.
_SIGNIFICANT_CHARACTERS = 48

# Words commonly found in identifiers and placeholders across code bases.
COMMON_IDENTIFIER_WORDS = """
    access account address admin algorithm api application argument authentication authorization backend base64 bearer
    bucket buffer builder cache callback certificate change changeme class client config configuration connection
    context controller cookie create credentials current database decode default delete development directory dummy
    encode encryption endpoint environ environment error example expiration factory field file format function generate
    getenv handler hash header here host identifier index input insert instance internal key length list load local
    localhost login manager master message method name none null number object options output parameter password path
    placeholder private process production profile property provider public random read redacted refresh replace request
    required reset resource response result sample secret security server service session settings sha256 signature
    storage store string system test timeout token type undefined update user username utf8 validate value variable
    version with your your_api_key_here 0123456789 1234567890 abcdefghijklmnopqrstuvwxyz
""".split()

# Shuffled printable bytes, prepended so that zstandard entropy-codes its literals even for short contexts.
# Otherwise a candidate could score too low just because adding it triggered entropy coding.
_COMPRESSOR_PADDING = bytes(
    Random(0).sample(range(33, 127), k=12 * 94, counts=[12] * 94)
)

_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_RUN = re.compile(r"[0-9a-f]{24,}")

# A candidate is a maximal run of the characters used in keys and passwords.
_VALUE = r"[A-Za-z0-9+/_.~!#$%^&*@-]"
_CANDIDATE = re.compile(
    rf"(?<!{_VALUE}){_VALUE}{{{MIN_NOVEL_BYTES},}}+(?:==?(?!{_VALUE}|[\"']))?"
)
_CUE = re.compile(
    rb"pass(?:word|wd|phrase|code)|secret|token|credential|bearer|authorization|signature|cookie|session"
    rb"|(?:pass|pwd|keys?|auth|salt)(?![a-z])"
)
_VALUE_PREFIX = re.compile(
    rf"""(?:[=:]|[\[(,](?=\s*["'])|\n\s*(?:[-*•]|[0-9]+[.)])|(?:{_CUE.pattern.decode()})(?: is)?)\s*["'`]?\Z""",
    re.IGNORECASE,
)
_LINE_END = re.compile(r"""["',]*+[ \t\r]*+(?:\n|\Z)""")
_NAME = re.compile(r"[A-Z][a-z]++(?:-[A-Z][a-z]++)*+")
_TOKEN_PREFIX = re.compile(
    r"gh[opsur]_|github_pat_|glpat-|xox[abeprs]-|[rs]k_(?:live|test)_|sk-|AIza|eyJ|npm_|hf_"
)
_URL_PASSWORD = re.compile(r"://[^\s/:@]*+:([^\s/@]++)@")
_ESCAPED = re.compile(r"(?<=\\)[nrt]")
_URL_OR_EMAIL = re.compile(r"//|[^@]++@[A-Za-z0-9-]++\.[A-Za-z]")
_MIXED_ALPHANUMERIC = re.compile(
    r"[0-9][^0-9A-Za-z]?[A-Za-z]|[A-Za-z][^0-9A-Za-z]?[0-9]|[a-z][A-Z][a-z]?[A-Z]"
)
# Long digit runs and non-repeating symbols, which are not expected in words, dates or short numbers.
_DIGIT_RUN_OR_SYMBOL = re.compile(r"[0-9]{5,}|([^0-9A-Za-z_./-])(?!\1)")
# Maps letters to 1-26, ignoring case, and all other bytes to 0.
_LETTER_CODES = bytes(
    byte % 32 if bytes([byte]).isalpha() else 0 for byte in range(256)
)
_NUM_LETTER_CODES = 27

# Private key lines may be indented, individually quoted, or separated by escaped line breaks.
_KEY_BEGIN_MARKER = r"BEGIN (?:[A-Z0-9]++ ){0,3}?PRIVATE KEY(?: BLOCK)?-----"
_KEY_LINE_BREAK = r"""(?:[ \t"',+]*+(?:[\r\n]|\\++[rn]))++[ \t"']*+"""
_KEY_HEADER = rf"[A-Za-z-]++: [^\r\n\\]*+{_KEY_LINE_BREAK}"
_KEY_LINE = r"(?:[A-Za-z0-9+/=]++|\\/)++"
_PRIVATE_KEY = re.compile(
    rf"{_KEY_BEGIN_MARKER}(?:{_KEY_LINE_BREAK}|\s++)(?:{_KEY_HEADER})*+({_KEY_LINE}(?:{_KEY_LINE_BREAK}{_KEY_LINE})*+)"
)
_KEY_BLOCK = re.compile(rf"{_KEY_BEGIN_MARKER}.*?(?=-----END|\Z)", re.DOTALL)
_BRACKET = re.compile(r"[][(){}]")
_LIST_ITEM = re.compile(
    rf"""\s*+(?:[-*•]\s|[0-9]++[.)]\s|["']?{_VALUE}*+=*+["']?,?\s*+$)"""
)


def build_identifier_dictionary(documents: DataFrame, size: int = 4096) -> list[str]:
    """Return the top ``size`` words in snake_case or camelCase identifiers, by descending document frequency.

    Words must have 3 to 20 letters and identifiers must have no digits, which excludes even widely duplicated keys.
    """
    identifier_pattern = (
        r"(?<!\w)[A-Za-z][a-z]{1,19}+(?:(?:_[a-z]|[A-Z])[a-z]{2,19}+){1,8}+(?!\w)"
    )
    identifiers = F.array_join(
        F.regexp_extract_all("text", F.lit(identifier_pattern), 0), " "
    )
    words = F.transform(
        F.regexp_extract_all(identifiers, F.lit("[A-Za-z][a-z]{2,}"), 0),
        lambda word: F.lower(word),
    )
    counts = (
        documents.select(F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("word")
        .count()
    )
    return [
        row.word
        for row in counts.orderBy(F.desc("count"), "word").limit(size).collect()
    ]


def find_secrets(
    documents: DataFrame,
    dictionary: Sequence[str] = (),
    min_novelty: float = MIN_NOVELTY,
) -> DataFrame:
    """Add a ``spans`` column with the secrets found in ``text``, replacing any existing column of that name.

    ``dictionary`` extends the common identifier words. ``min_novelty`` is in compressed bytes per character.
    """

    def scan(texts: list[str]) -> list[list[Span]]:
        return list(map(SecretScanner(dictionary, min_novelty).scan, texts))

    return documents.withColumn("spans", map_texts(F.col("text"), scan, SPANS_TYPE))


def redact_secrets(
    documents: DataFrame,
    dictionary: Sequence[str] = (),
    min_novelty: float = MIN_NOVELTY,
) -> DataFrame:
    """Replace each secret that ``find_secrets`` detects with ``[SECRET]``. Assignments keep their variable name."""

    def redact(texts: list[str]) -> list[str]:
        scanner = SecretScanner(dictionary, min_novelty)
        return [
            redacted(
                text, (_extract_secret_span(text, span) for span in scanner.scan(text))
            )
            for text in texts
        ]

    return with_text(documents, map_texts(F.col("text"), redact, pa.string()))


class SecretScanner:
    """Scans texts for secrets, reusing a single dictionary-primed compressor."""

    def __init__(
        self, dictionary: Sequence[str] = (), min_novelty: float = MIN_NOVELTY
    ) -> None:
        words = [*reversed(dictionary), *COMMON_IDENTIFIER_WORDS]
        case_variants = "\n".join(
            (
                "_".join(words).upper(),
                "".join(map(str.capitalize, words)),
                "_".join(words),
            )
        )
        zstd_dict = zstandard.ZstdCompressionDict(
            case_variants.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(
            level=15, dict_data=zstd_dict, write_content_size=False
        )
        self._min_novelty = min_novelty
        self._pair_counts = _pair_counts(" ".join(words))

    def scan(self, text: str) -> list[Span]:
        """Return the pattern matches, plus any high-novelty candidates that are not already fully covered."""
        spans = list(_find_pattern_matches(text))
        coverage_mask = build_coverage_mask(text, spans)
        for start, end, may_be_words in _find_candidates(text):
            if may_be_words and (
                not _is_in_value_position(text, start, end)
                or self._reads_like_words(text, start, end)
            ):
                continue
            threshold = max(
                MIN_NOVEL_BYTES,
                self._min_novelty * min(end - start, _SIGNIFICANT_CHARACTERS),
            )
            if (
                0 in coverage_mask[start:end]
                and self.novel_bytes(text, start, end) >= threshold
            ):
                spans.append(Span("novel", start, end, by_pattern=False))
                coverage_mask[start:end] = b"\x01" * (end - start)
        return sort_spans(spans, KINDS)

    def novel_bytes(self, text: str, start: int, end: int) -> int:
        """Count the bytes a candidate adds to its compressed context, masking repeats that would lower its score."""
        candidate = text[start:end]
        window = text[
            max(start - CONTEXT_CHARACTERS - len(candidate), 0) : end
            + CONTEXT_CHARACTERS
            + len(candidate)
        ]
        offset = max(min(start - CONTEXT_CHARACTERS, len(candidate)), 0)
        masked = window.replace(candidate, "\0" * len(candidate))
        context = masked[
            offset : offset
            + min(start, CONTEXT_CHARACTERS)
            + len(candidate)
            + CONTEXT_CHARACTERS
        ]
        baseline = _COMPRESSOR_PADDING + context.replace("\0", "").encode()
        return len(self._compressor.compress(baseline + candidate.encode())) - len(
            self._compressor.compress(baseline)
        )

    def _reads_like_words(self, text: str, start: int, end: int) -> bool:
        """Return whether a candidate falls below the novelty threshold under a letter bigram model."""
        candidate = text[start:end]
        context = f"{text[max(start - CONTEXT_CHARACTERS, 0) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
        counts = self._pair_counts + _pair_counts(context.replace(candidate, " "))
        unigram_counts = counts.sum(axis=0) + 1
        counts = counts + _NUM_LETTER_CODES / 4 * unigram_counts / unigram_counts.sum()
        bits = -np.log2(
            (counts / counts.sum(axis=1, keepdims=True)).take(
                _letter_bigram_codes(candidate)
            )
        ).sum()
        cost_bytes = bits / 8 + sum(
            len(match[0]) for match in _DIGIT_RUN_OR_SYMBOL.finditer(candidate)
        )
        return cost_bytes < max(MIN_NOVEL_BYTES, self._min_novelty * len(candidate))


def _is_in_value_position(text: str, start: int, end: int) -> bool:
    """Return whether a string is assigned, listed, alone on its line or right after a cue, excluding proper names."""
    prefix = (
        text[start - CUE_DISTANCE : start]
        if start >= CUE_DISTANCE
        else "\n" + text[:start]
    )
    is_on_own_line = prefix.rstrip(" \t\"'").endswith("\n") and _LINE_END.match(
        text, end
    )
    return bool(is_on_own_line or _VALUE_PREFIX.search(prefix)) and not _NAME.fullmatch(
        text, start, end
    )


def _letter_bigram_codes(text: str) -> np.ndarray:
    """Return the integer code of each character bigram that contains at least one letter."""
    codes = np.frombuffer(
        f" {text}".encode().translate(_LETTER_CODES), np.uint8
    ).astype(np.int64)
    bigrams = codes[:-1] * _NUM_LETTER_CODES + codes[1:]
    return bigrams[bigrams > 0]


def _pair_counts(text: str) -> np.ndarray:
    return np.bincount(
        _letter_bigram_codes(text), minlength=_NUM_LETTER_CODES**2
    ).reshape(_NUM_LETTER_CODES, _NUM_LETTER_CODES)


def _find_pattern_matches(text: str) -> Iterator[Span]:
    if ":" in text or "=" in text:
        for match in _ASSIGNMENT.finditer(text):
            if len(match[1]) >= MIN_ASSIGNED_CHARACTERS:
                yield Span("assign", *match.span())
    yield from (Span("access", *match.span()) for match in _ACCESS_KEY.finditer(text))
    yield from (Span("hex", *match.span()) for match in _HEX_RUN.finditer(text))


def _find_candidates(text: str) -> Iterator[tuple[int, int, bool]]:
    """Yield ``(start, end, may_be_words)`` for each string in a sensitive context, ignoring cues inside the string."""
    for pattern in (_PRIVATE_KEY, _URL_PASSWORD):
        yield from ((*match.span(1), False) for match in pattern.finditer(text))
    cue_offsets = [
        match.start()
        for match in _CUE.finditer(text.encode("ascii", "replace").lower())
    ]
    scopes = [
        *_find_cue_scopes(text, cue_offsets),
        *map(re.Match.span, _KEY_BLOCK.finditer(text)),
    ]
    scope_starts = sorted(start for start, _ in scopes)
    scope_ends = sorted(end for _, end in scopes)

    def is_in_sensitive_scope(start: int, end: int) -> bool:
        num_inner_cues = bisect_left(cue_offsets, end) - bisect_left(cue_offsets, start)
        return (
            bisect_right(scope_starts, start) - bisect_right(scope_ends, start)
            > num_inner_cues
        )

    for match in _CANDIDATE.finditer(text):
        if (
            _TOKEN_PREFIX.match(match[0])
            or scopes
            and is_in_sensitive_scope(*match.span())
        ):
            start = match.start() + bool(_ESCAPED.match(text, match.start()))
            value = text[start : match.end()].rstrip(".")
            if not _URL_OR_EMAIL.match(value):
                yield start, start + len(value), not _MIXED_ALPHANUMERIC.search(value)


def _find_cue_scopes(
    text: str, cue_offsets: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Yield the range each cue covers: its line, any continuation lines, and at least ``CUE_DISTANCE`` characters."""
    if not cue_offsets:
        return
    lines = text.split("\n")
    line_starts = [0, *accumulate(len(line) + 1 for line in lines)]
    block_ends = _find_block_ends(lines)
    for cue_offset in cue_offsets:
        line_index = bisect_right(line_starts, cue_offset) - 1
        yield line_starts[line_index], max(
            line_starts[block_ends[line_index]], cue_offset + CUE_DISTANCE + 1
        )


def _find_block_ends(lines: Sequence[str]) -> list[int]:
    """Return each line's exclusive block end. Brackets, indents, list items and trailing separators extend a block."""
    block_ends = list(range(1, len(lines) + 1))
    bracket_stack = []
    for line_index, line in enumerate(lines):
        for bracket in _BRACKET.findall(line):
            if bracket in "[({":
                bracket_stack.append(line_index)
            elif bracket_stack:
                block_ends[bracket_stack.pop()] = line_index + 1
    indents = [len(line) - len(line.lstrip()) for line in lines]
    is_continuation = [
        prev_line.rstrip().endswith((",", ":", "=", "\\"))
        or bool(_LIST_ITEM.match(line))
        for prev_line, line in zip(["", *lines], lines)
    ]
    for line_index in reversed(
        [line_index for line_index, line in enumerate(lines) if line.strip()]
    ):
        while (end := block_ends[line_index]) < len(lines) and (
            is_continuation[end] or indents[end] > indents[line_index]
        ):
            block_ends[line_index] = block_ends[end]
    return block_ends


def _extract_secret_span(text: str, span: Span) -> Span:
    start = (
        _ASSIGNMENT.match(text, span.start).start(1)
        if span.kind == "assign"
        else span.start
    )
    return span._replace(kind="secret", start=start)
