"""Detect PII in text using regex patterns and a skip-chain conditional random field (CRF).

The CRF detects entities with no fixed format: names, street addresses, local phone numbers, ID numbers and dates of
birth. Adjacent tokens are linked as in a linear chain. Skip edges also link each token to the previous and first
mentions of the same word or number, regardless of distance, punctuation or capitalisation (Sutton and McCallum,
"Collective Segmentation and Labeling of Distant Entities", 2004). Loopy belief propagation then passes the evidence
from one "Dr. Okafor" to every standalone "Okafor" in the document.

Graph nodes are numbers, capitalised words, words in caseless scripts, and lower-case words that follow a cue such as
"dr." or "name is". If a word from a detected entity also appears in lower case, inference runs again with nodes for
those mentions. All other words only provide context for their neighbours.

Detection needs no shuffle. Each row is processed independently, and null or empty text yields no spans. Text is never
truncated, and an empty DataFrame produces an empty result.
"""

import re
import sys
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fraudloom.llm.pii_patterns import (
    PATTERN_KINDS,
    extract_digits,
    find_pattern_matches,
)
from fraudloom.llm.random_fields import (
    Edges,
    ConditionalRandomField,
    Graph,
    Messages,
    fit,
    with_loops,
)
from fraudloom.llm.spans import (
    SPANS_TYPE,
    Span,
    build_coverage_mask,
    sort_spans,
    redacted,
    with_text,
)
from fraudloom.llm.udfs import map_texts
from fraudloom.operators.relational import sample_by_hash

LABELS = (None, "name", "address", "phone", "identifier", "birth_date")
KINDS = (*PATTERN_KINDS, "name", "address", "identifier", "birth_date")

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = frozenset("""
    Alice Amanda Andrea Andrew Anna Anthony Antonio Barbara Bob Brian Camille Carlos Carmen Carol Charles
    Christopher Claire Daniel David Diego Edward Elena Elizabeth Emily Emma Eric Frank George Hannah Hans Helen
    Henry Isabel Jack Jacques James Jane Javier Jean Jennifer Jessica John Jorge Joseph José Juan Julia Julie Karen
    Karl Kevin Klaus Laura Linda Lisa Louis Lucas Lucía Luis Lukas Manuel Margaret Maria Marie Mark Martin Mary
    María Matthew Michael Michelle Miguel Monika Nancy Nicolas Oliver Olivia Pablo Patricia Paul Pedro Peter Petra
    Philippe Pierre Rachel Richard Robert Sabine Sandra Sarah Sofia Sophie Stefan Stephen Steven Susan Thomas Tom
    Ursula William Wolfgang
    """.split())

TITLES = "Mr. Mrs. Ms. Dr. Prof. Mr Mrs Ms Dr Miss Herr Frau Monsieur Madame Señor Señora".split()
MONTHS = "January February March April May June July August September October November December".split()
STREET_TYPES = (
    "Street St Avenue Ave Road Rd Lane Drive Boulevard Court Way Terrace".split()
)
# The street type precedes the name in French and Spanish, and is a suffix in German.
LEADING_STREET_TYPES = (
    "rue allée chemin impasse quai Avenida Calle Camino Paseo Plaza".split()
)
STREET_SUFFIXES = ("straße", "strasse", "weg", "platz", "gasse", "allee")

# Stop words in the same four languages. In lower case, they are rarely part of a name.
COMMON_WORDS = frozenset("""
    a about after all an and are as asked at be been before but by came can could did do does for from had has have he
    her here him his i if in into is it its may me my no not of on or our said says she should so than that the their
    them then there they this to told us was we went were what when which who will with would you your
    aber auf aus bei das dem den der die ein eine er für hat ich im ist mit nicht sie und von war zu
    à au avec dans de des du elle en est et il je la le les mais pour qui sur un une
    con del el es ha las los para pero por que se su una y
    """.split())

# Words in the same class share features.
_WORD_CLASSES = {
    "<given name>": GIVEN_NAMES,
    "<title>": TITLES,
    "<month>": MONTHS,
    "<street>": STREET_TYPES,
    "<leading street>": LEADING_STREET_TYPES,
}
_CLASS_BY_WORD = {
    word.lower(): name for name, words in _WORD_CLASSES.items() for word in words
}

_SPACE, _COMMA, _FULL_STOP, _SKIP = range(4)
_CHAIN_EDGES = {" ": _SPACE, ", ": _COMMA, ". ": _FULL_STOP}
# A full stop ends a chain unless it belongs to a title or an initial.
_ABBREVIATION_FEATURES = frozenset(("word after <title>", "word after <initial>"))
_CAPITALS = "".join(
    filter(str.isalpha, filter(str.istitle, map(chr, range(sys.maxunicode + 1))))
)
# Character classes with many ranges outside the Basic Multilingual Plane are slow, so match that area as one range.
_CANDIDATE_CAPITALS = (
    "".join(letter for letter in _CAPITALS if letter < "\U00010000")
    + "\U00010000-\U0010ffff"
)
# Matches a number with its internal separators, or a capitalised word.
_TOKEN = re.compile(
    rf"[0-9({_CANDIDATE_CAPITALS}](?<!\w.)(?:(?<=[{_CAPITALS}])\w*+(?:[-'’][{_CAPITALS}0-9]\w*+)*+"
    r"|(?:(?<=[0-9])|(?<=\()[0-9]++\) ?[0-9])(?:[ ./-]?[0-9])*+\w*+)"
)
# Matches caseless scripts from Hebrew to Chinese and Korean, including their vowel signs.
_CASELESS = re.compile(
    r"[א-תؠ-ٟٮ-ۓܐ-ॣॱ-႟ᄀ-ፚក-៓" r"ぁ-ヺー-鿿가-힣\U00020000-\U000323af]++"
)
_WORD = re.compile(r"[^\W\d_]++(?:-[^\W\d_]++|['’][^\W\d_]{3,}+)*+")
_CUES = (
    *TITLES,
    *"name is,name ist,named,heiße,m'appelle,me llamo,signed by,written by,contact,dear,hello,hi".split(
        ","
    ),
    *"name: patient: customer: author: contact: attn: sincerely, regards,".split(),
)
_CUE = re.compile(rf"\b(?:{'|'.join(re.escape(cue.lower()) for cue in _CUES)})(?= )")
_DIGITS_AS_ZERO = str.maketrans("123456789", "0" * 9)
_CHUNK_BYTES = 2**18
_CONTEXT_CHARACTERS = 32
# The model learns that longer runs of capitalised words are headings or all-caps text.
_MAX_ENTITY_TOKENS = 7
# Log-odds penalty that the cues for a repeated word must overcome for all its mentions to be labelled.
_SHARED_ENTITY_PENALTY = 1.0


class _Token(NamedTuple):
    start: int
    end: int
    pattern: str | None


def train(examples: DataFrame, max_documents: int = 2000) -> ConditionalRandomField:
    """Fit the CRF on rows of ``text`` and ``spans`` (structs of ``kind``, ``start`` and ``end``).

    Up to ``max_documents`` rows are sampled by hash and collected to the driver. Kinds not in ``LABELS`` are ignored.
    Training is piecewise: the chain is fitted by likelihood, and the shared skip-edge potential is estimated from how
    often endpoint labels agree. That potential favours no label, so repetition alone never marks a word as PII.
    """
    sample_df = sample_by_hash(
        examples.dropna(subset="text"), ["text", "spans"], max_documents
    )
    chains, agreements = [], Counter()
    for text, spans in sample_df.select("text", "spans").collect():
        tokens = _tokenize(text, list(find_pattern_matches(text)))
        graph, labels = _build_graph(text, tokens), _label_tokens(
            text, tokens, spans or ()
        )
        chains.append(_chains_without_repeated_entities(graph, labels))
        agreements.update(
            labels[src] == labels[dst]
            for src, dst, kind in graph.edges
            if kind == _SKIP
        )
    model = fit(chains, len(LABELS), _SKIP + 1, _infer_with_skip_edges, penalty=0.05)
    model.edge_weights[_SKIP] = np.log(
        (agreements[True] + 1) / (agreements[False] + 1)
    ) * np.eye(len(LABELS))
    return model


def find_personal_data(
    documents: DataFrame, model: ConditionalRandomField
) -> DataFrame:
    """Add or replace a ``spans`` column containing the PII detected in ``text``.

    Every pattern match is reported, regardless of the model's prediction.
    """
    return documents.withColumn(
        "spans",
        map_texts(
            F.col("text"), partial(_detect_spans, model), SPANS_TYPE, _CHUNK_BYTES
        ),
    )


def redact_personal_data(
    documents: DataFrame, model: ConditionalRandomField
) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects with a placeholder such as ``[NAME]``."""

    def redact(texts: list[str]) -> list[str]:
        return list(map(redacted, texts, _detect_spans(model, texts)))

    return with_text(
        documents, map_texts(F.col("text"), redact, pa.string(), _CHUNK_BYTES)
    )


def _detect_spans(model: ConditionalRandomField, texts: list[str]) -> list[list[Span]]:
    matches = [list(find_pattern_matches(text)) for text in texts]
    tokens = list(map(_tokenize, texts, matches))
    entities = _predict_entities(model, texts, tokens)
    repeats = list(map(_find_repeated_mentions, texts, tokens, entities))
    rerun_indices = [i for i, mentions in enumerate(repeats) if mentions]
    expanded_tokens = [
        _tokenize(texts[i], matches[i], repeats[i]) for i in rerun_indices
    ]
    for i, spans in zip(
        rerun_indices,
        (
            _predict_entities(model, [texts[i] for i in rerun_indices], expanded_tokens)
            if rerun_indices
            else ()
        ),
    ):
        entities[i] = spans
    return [
        sort_spans([*pattern_spans, *model_spans], KINDS)
        for pattern_spans, model_spans in zip(matches, entities)
    ]


def _predict_entities(
    model: ConditionalRandomField,
    texts: Sequence[str],
    tokens: Sequence[Sequence[_Token]],
) -> list[list[Span]]:
    labels = (
        marginals.argmax(axis=1).tolist()
        for marginals in model.marginals(list(map(_build_graph, texts, tokens)))
    )
    return list(map(list, map(_labels_to_spans, texts, tokens, labels)))


def _find_repeated_mentions(
    text: str, tokens: Sequence[_Token], entities: Sequence[Span]
) -> list[re.Match]:
    """Find mentions of entity words that are not yet tokens, skipping generic words such as "will" or "street"."""
    words = {
        word.lower()
        for entity in entities
        for word in _WORD.findall(text, entity.start, entity.end)
    }
    words = {
        word
        for word in words - COMMON_WORDS
        if len(word) >= 3 and _CLASS_BY_WORD.get(word) in (None, "<given name>")
    }
    if not words:
        return []
    covered = build_coverage_mask(text, tokens)
    return [
        word
        for word in _WORD.finditer(text)
        if word[0].lower() in words and 1 not in covered[slice(*word.span())]
    ]


def _infer_with_skip_edges(
    scores: np.ndarray, edges: Edges, potentials: np.ndarray
) -> Messages:
    """Run loopy belief propagation over both chain and skip edges."""
    return with_loops(
        share_penalty_across_mentions(scores, edges, potentials), edges, potentials
    )


def share_penalty_across_mentions(
    scores: np.ndarray, edges: Edges, potentials: np.ndarray
) -> np.ndarray:
    """Return node scores adjusted so that all mentions of a word share a single entity penalty.

    Mentions without a cue must not count as independent evidence against an entity, or thirty of them would outweigh
    one with a title. For a label predicted at another mention, the chain-only penalty is therefore reduced to this
    mention's share. The adjustment is divided among the repeated words in the same chain.
    """
    is_skip = edges.kind == _SKIP
    if not is_skip.any():
        return scores
    skip_edges = edges.only(is_skip)
    chain_edges = edges.only(~is_skip)
    first_mention = np.arange(len(scores))
    starts_chain = np.ones(len(scores), bool)
    np.minimum.at(first_mention, skip_edges.second, skip_edges.first)
    starts_chain[chain_edges.second] = False
    mention_counts = np.bincount(first_mention)[first_mention]
    chain_ids = starts_chain.cumsum()
    chain_beliefs = with_loops(scores, chain_edges, potentials).beliefs
    is_predicted = np.zeros(scores.shape, bool)
    is_predicted[first_mention, chain_beliefs.argmax(axis=1)] = True
    excess = is_predicted[first_mention] * np.maximum(
        chain_beliefs[:, :1]
        - chain_beliefs
        - _SHARED_ENTITY_PENALTY / mention_counts[:, None],
        0,
    )
    return (
        scores
        + excess
        / np.maximum(np.bincount(chain_ids, excess.any(axis=1))[chain_ids], 1)[:, None]
    )


def _chains_without_repeated_entities(
    graph: Graph, labels: Sequence[int]
) -> tuple[Graph, list[int]]:
    """Drop chains with a repeated entity, whose label may depend on another mention and introduce spurious cues."""
    chain_ids = list(range(len(labels)))
    chain_edges = [edge for edge in graph.edges if edge[-1] != _SKIP]
    for src, dst, _ in chain_edges:
        chain_ids[dst] = chain_ids[src]
    excluded_chains = {
        chain_ids[node]
        for *endpoints, kind in graph.edges
        if kind == _SKIP
        for node in endpoints
        if labels[node]
    }
    retained_nodes = [
        node for node in range(len(labels)) if chain_ids[node] not in excluded_chains
    ]
    new_index = {node: i for i, node in enumerate(retained_nodes)}
    edges = [
        (new_index[src], new_index[dst], kind)
        for src, dst, kind in chain_edges
        if src in new_index
    ]
    return Graph([graph.features[node] for node in retained_nodes], edges), [
        labels[node] for node in retained_nodes
    ]


def _label_tokens(
    text: str, tokens: Sequence[_Token], spans: Sequence[Row]
) -> list[int]:
    labels = np.zeros(len(text), int)
    for span in spans:
        if span.kind in LABELS:
            labels[span.start : span.end] = LABELS.index(span.kind)
    return [labels[token.start] for token in tokens]


def _find_uncapitalised_candidates(text: str) -> Iterator[re.Match]:
    """Yield up to ``_MAX_ENTITY_TOKENS`` lower-case words after each cue, then all words in caseless scripts."""
    # U+0130 is the only letter whose lower-case form is longer, so replace it to preserve offsets.
    for cue in _CUE.finditer(text.replace("İ", "I").lower()):
        end = cue.end()
        for _ in range(_MAX_ENTITY_TOKENS):
            word = text.startswith(" ", end) and _WORD.match(text, end + 1)
            if not word or not word[0][0].islower():
                break
            yield word
            end = word.end()
    yield from _CASELESS.finditer(text)


def _tokenize(
    text: str, matches: Sequence[Span], repeats: Iterable[re.Match] = ()
) -> list[_Token]:
    """Return candidate entity tokens, excluding consecutive duplicate words.

    A matched phone or card number becomes a single token, so it provides evidence for its other mentions.
    """
    covered, token_matches = build_coverage_mask(text, matches), list(
        _TOKEN.finditer(text)
    )
    for left, right in pairwise(token_matches):
        if (
            left[0] == right[0]
            and len(text[left.start() : right.start()].split(None, 1)) == 1
        ):
            if "\n" not in text[left.end() : right.start()]:
                covered[left.start()] = covered[right.start()] = 1
    tokens = [
        _Token(start, end, None)
        for start, end in map(re.Match.span, token_matches)
        if 1 not in covered[start:end]
    ]
    tokens += (
        _Token(match.start, match.end, match.kind)
        for match in matches
        if match.kind in ("phone", "card")
    )
    if words := [*_find_uncapitalised_candidates(text), *repeats]:
        covered = build_coverage_mask(text, [*matches, *tokens])
        for start, end in map(re.Match.span, words):
            if 1 not in covered[start:end]:
                tokens.append(_Token(start, end, None))
                covered[start:end] = b"\x01" * (end - start)
    return sorted(tokens)


def _build_graph(text: str, tokens: Sequence[_Token]) -> Graph:
    vocabulary = set(text.replace(".", " ").replace(",", " ").split())
    graph = Graph([], [])
    first_mention = {}
    last_mention = {}
    previous_end = 0
    chain_position = 0
    for node, (start, end, pattern) in enumerate(tokens):
        token = text[start:end]
        word = token.lower()
        has_lowercase_mention = word != token and word in vocabulary
        features = (
            [f"pattern={pattern}"]
            if pattern
            else _token_features(text, start, end, word, has_lowercase_mention)
        )
        graph.features.append(features)
        kind = (
            _CHAIN_EDGES.get(text[previous_end:start])
            if node and start - previous_end <= 2
            else None
        )
        if kind == _FULL_STOP and not _ABBREVIATION_FEATURES.intersection(features):
            kind = None
        previous_end = end
        chain_position = 0 if kind is None else chain_position + 1
        if chain_position:
            features.append(f"run={min(chain_position, _MAX_ENTITY_TOKENS)}")
            graph.edges.append((node - 1, node, kind))
        # Match numbers on their trailing digits, since a phone number may appear with or without its country code.
        mention_key, min_length = (
            (word, 3) if token[0].isalpha() else (extract_digits(token)[-9:], 6)
        )
        if len(mention_key) >= min_length:
            if mention_key in first_mention:
                graph.edges.extend(
                    (src, node, _SKIP)
                    for src in {first_mention[mention_key], last_mention[mention_key]}
                )
            first_mention.setdefault(mention_key, node)
            last_mention[mention_key] = node
    return graph


def _token_features(
    text: str, start: int, end: int, word: str, has_lowercase_mention: bool
) -> list[str]:
    """Extract lexical, shape and context features for a token."""
    token = text[start:end]
    left_context = text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower()
    if token.isalpha() or not (digits := extract_digits(token)):
        shape = (
            "initial" if len(token) == 1 else "capitals" if token.isupper() else "word"
        )
        token_type = "word"
        shape = "given name" if token in GIVEN_NAMES else shape
        form = "plain" if has_lowercase_mention else "proper"
    else:
        token_type = "number"
        word = ""
        left_context = left_context.translate(_DIGITS_AS_ZERO)
        form = token.translate(_DIGITS_AS_ZERO)
        shape = (
            "code"
            if sum(map(str.isalpha, token)) > len(digits) // 2 + 1
            else f"{min(len(digits), 12)} digits"
        )
    _, prev3, prev2, prev1 = f"^ ^ ^ ^ {left_context}".rsplit(None, 3)
    next_token = f"{text[end : end + _CONTEXT_CHARACTERS]} $".split(None, 1)[0]
    prev1 = _CLASS_BY_WORD.get(prev1, prev1)
    prev2 = _CLASS_BY_WORD.get(prev2, prev2)
    next_word = next_token.lower()
    if len(prev1) == 2 and prev1[1] == "." and text[start - 3].isupper():
        prev1 = "<initial>"
    if token_type == "word" and not token[0].isupper():
        return _uncapitalised_features(word, left_context.split(), next_word)
    starts_sentence = prev1[-1] in ".!?^" or left_context[-1] == "\n"
    return [
        f"{shape} opens={starts_sentence} capital follows={next_token[0].isupper()}",
        f"{shape} glued={len(next_token) > 2 and text[end] == next_token[0]}",
        f"form={form}",
        f"word={'<street name>' if word.endswith(STREET_SUFFIXES) else _CLASS_BY_WORD.get(word, word)}",
        f"{token_type} after {prev1}",
        f"{token_type} after {prev2} {prev1}",
        f"{token_type} near {prev2}",
        f"{token_type} near {prev3}",
        f"{token_type} before {_CLASS_BY_WORD.get(next_word, next_word)}",
    ]


def _uncapitalised_features(
    word: str, previous_words: Sequence[str], next_word: str
) -> list[str]:
    """Extract cue and word-class features, the only signals of a name's boundaries in uncapitalised text."""
    prev2, prev1 = ["^", "^", *previous_words][-2:]
    word_class, prev1_class, prev2_class, next_class = map(
        _word_class, (word, prev1, prev2, next_word)
    )
    return [
        f"uncapitalised {word_class}",
        f"uncapitalised after {prev1}",
        f"uncapitalised after {prev2} {prev1}",
        f"uncapitalised after {' '.join(previous_words[-3:])}",
        f"uncapitalised {word_class} after {prev1_class}",
        f"uncapitalised {word_class} after {prev2} {prev1_class}",
        f"uncapitalised {word_class} before {next_class}",
        f"uncapitalised {word_class} after {prev2_class} {prev1_class} before {next_class}",
    ]


def _word_class(word: str) -> str:
    if word in COMMON_WORDS:
        return "<common>"
    return _CLASS_BY_WORD.get(word) or (
        "<mark>"
        if not word[0].isalpha()
        else "<lower>" if word.islower() else "<caseless>"
    )


def _labels_to_spans(
    text: str, tokens: Sequence[_Token], labels: Sequence[int]
) -> Iterator[Span]:
    """Merge adjacent tokens with the same label into spans. Names continue across punctuation only after an initial."""
    entity = None
    for (start, end, pattern), label in zip(tokens, labels):
        if label and not pattern:
            kind = LABELS[label]
            gap = text[entity.end : start] if entity and entity.kind == kind else None
            if kind == "address" and gap and gap.strip() in LEADING_STREET_TYPES:
                gap = " "
            if (
                gap == " "
                or gap in _CHAIN_EDGES
                and (kind in ("address", "birth_date") or text[start - 3].isupper())
            ):
                entity = entity._replace(end=end)
                continue
            if entity:
                yield entity
            entity = Span(kind, start, end, by_pattern=False)
    if entity:
        yield entity
