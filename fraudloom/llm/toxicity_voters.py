"""Cheap, noisy voters (labelling functions) for toxicity: lexicons of words or stems, and regex patterns."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CLEAN, TOXIC = 0, 1

# A word's terms are the word itself and its prefix stems, marked with an asterisk: "idiotically", "idiot*", "idiotic*".
STEM_LENGTHS = (5, 7)
# Added to a text's word count when computing densities, so that a single word cannot dominate a very short text.
PADDING_WORDS = 100


class Lexicon(NamedTuple):
    """Voter that fires if at least ``min_hits`` words match ``terms``, at a density of at least ``min_density``."""

    name: str
    terms: Sequence[str]
    stands_for: int = TOXIC
    min_hits: int = 1
    min_density: float = 0.003


class Pattern(NamedTuple):
    """Voter that fires if the text matches a regular expression in RE2 syntax. Matching runs in linear time."""

    name: str
    expression: str
    stands_for: int = TOXIC


Voter = Lexicon | Pattern

# Voters for common abuse in four languages, plus two that indicate clean text.
HANDWRITTEN_VOTERS = (
    Lexicon(
        "stupidity",
        "brainless cretin dimwit dumb dumbass halfwit idiot* imbecile moron* nitwit stupid".split(),
    ),
    Lexicon(
        "contempt",
        "clown coward creep freak jerk loser losers lowlife pathetic useless worthless".split(),
    ),
    Lexicon(
        "disgust",
        "disgusting filth filthy garbage repulsive revolting scum scumbag trash vermin vile".split(),
    ),
    Lexicon(
        "profanity",
        "asshole* bastard* bitch* bullshit crap dickhead fuck fucker fucking shit shitty".split(),
    ),
    Lexicon(
        "german",
        "abschaum arschloch blödmann depp dreckskerl dummkopf mistkerl scheiße trottel versager".split(),
    ),
    Lexicon(
        "french",
        "abruti connard connasse crétin débile enfoiré imbécile merde minable ordure salaud".split(),
    ),
    Lexicon(
        "spanish",
        "asqueroso cabrón escoria estúpida estúpido gilipollas imbécil mierda payaso pendejo".split(),
    ),
    Lexicon(
        "courtesy",
        "appreciate bitte danke gracias grateful kindly merci please regards thank*".split(),
        CLEAN,
    ),
    Pattern(
        "attack",
        r"(?i)\byou('re| are)? (such |so |just )?(an? )?(idiot|moron|loser|fool|stupid|ugly|disgrace)\b",
    ),
    Pattern(
        "threat",
        r"(?i)\b(i|we)('ll| will|'m going to| am going to) (kill|hurt|beat|destroy|strangle) you\b",
    ),
    Pattern(
        "dismissal",
        r"(?i)\b(shut up|go to hell|get lost|screw you|piss off|(nobody|no one) (likes|wants) you)\b",
    ),
    Pattern(
        "death_wish",
        r"(?i)\b(kill yourself|drop dead|hope you die|(should|deserves? to) (all )?(die|be shot))\b",
    ),
    Pattern(
        "dehumanising",
        r"(?i)\b(they|these people|those people) are (all )?(animals|parasites|rats|subhuman)\b",
    ),
    Pattern(
        "masked",
        r"(?i)\b(f[*#@]+c?k|sh[*#!1]+t|b[*#!1]+tch|a[*$]{2}hole|[i1]d1[o0]t|idi0t|st[*0]pid|stup1d)",
    ),
    Pattern("shouting", r"[A-Z]{3,} [A-Z]{3,}[A-Z ]*!!"),
    Pattern(
        "reporting",
        r"(?i)\b(according to|is defined as|researchers found|the (term|word) \S+ means)\b",
        CLEAN,
    ),
)


class Words(NamedTuple):
    """Sparse counts of lowercased words: text ``owners[i]`` contains word ``uses[i]`` with frequency ``times[i]``.

    ``terms`` holds the vocabulary, followed by one array of stems per stem length (null where the word is too short).
    """

    terms: list[pa.Array]
    owners: np.ndarray
    uses: np.ndarray
    times: np.ndarray
    padded_sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize the texts and count their words. A word is a run of Unicode letters, marks and digits."""
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\p{L}\p{M}\p{N} ]+", " "
        )
        tokens = pc.ascii_split_whitespace(normalised)
        is_word = pc.not_equal(tokens.flatten(), "")
        dict_encoded = tokens.flatten().filter(is_word).dictionary_encode()
        doc_indices = tokens.value_parent_indices().filter(is_word).to_numpy()
        vocab = dict_encoded.dictionary
        word_lengths = pc.utf8_length(vocab)
        stems = [
            pc.if_else(
                pc.greater_equal(word_lengths, length),
                pc.utf8_replace_slice(vocab, length, 2**31, "*"),
                None,
            )
            for length in STEM_LENGTHS
        ]
        padded_sizes = np.bincount(doc_indices, minlength=len(texts)) + PADDING_WORDS
        doc_word_keys, counts = np.unique(
            doc_indices << 32 | dict_encoded.indices.to_numpy(), return_counts=True
        )
        return cls(
            [vocab, *stems],
            doc_word_keys >> 32,
            doc_word_keys & 2**32 - 1,
            counts,
            padded_sizes,
        )


def count_hits(texts: pa.Array, words: Words, voters: Sequence[Voter]) -> np.ndarray:
    """Count the word or regex matches for each text (row) and voter (column)."""
    hits = np.zeros((len(texts), len(voters)), np.int64)
    lexicons = {
        column: voter
        for column, voter in enumerate(voters)
        if isinstance(voter, Lexicon)
    }
    bitmasks = _build_lexicon_bitmasks(words, lexicons)[words.uses]
    doc_indices, counts, bitmasks = (
        values[bitmasks != 0] for values in (words.owners, words.times, bitmasks)
    )
    for column in lexicons:
        hits[:, column] = np.bincount(
            doc_indices, counts * (bitmasks >> column & 1), len(texts)
        )
    if patterns := {
        column: voter.expression
        for column, voter in enumerate(voters)
        if column not in lexicons
    }:
        # Prefilter with one combined regex so that each individual pattern scans only a few texts.
        combined_pattern = "|".join(
            f"(?:{expression})" for expression in patterns.values()
        )
        candidates = pc.indices_nonzero(
            pc.match_substring_regex(texts, combined_pattern)
        )
        for column, expression in patterns.items():
            hits[candidates, column] = pc.count_substring_regex(
                texts.take(candidates), expression
            )
    return hits


def cast_votes(hits: np.ndarray, words: Words, voters: Sequence[Voter]) -> np.ndarray:
    """Return a boolean matrix indicating whether each voter (column) fires on each text (row)."""
    thresholds = [
        (voter.min_hits, voter.min_density) if isinstance(voter, Lexicon) else (1, 0)
        for voter in voters
    ]
    min_hits, min_density = np.transpose(thresholds)
    return hits >= np.maximum(min_hits, np.outer(words.padded_sizes, min_density))


def _build_lexicon_bitmasks(words: Words, lexicons: dict[int, Lexicon]) -> np.ndarray:
    """Build a bitmask per distinct word, with a bit set for each lexicon that contains the word or one of its stems."""
    mask_by_term = {}
    for column, lexicon in lexicons.items():
        for term in lexicon.terms:
            mask_by_term[term] = mask_by_term.get(term, 0) | 1 << column
    lexicon_terms = pa.array(list(mask_by_term), words.terms[0].type)
    masks = np.array([*mask_by_term.values(), 0], np.int32)
    return np.bitwise_or.reduce(
        [
            masks[pc.index_in(terms, lexicon_terms).fill_null(-1).to_numpy()]
            for terms in words.terms
        ]
    )
