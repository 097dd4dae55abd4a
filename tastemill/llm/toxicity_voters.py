"""Lexicon and regex voters (labelling functions) for toxicity detection. Patterns use RE2 syntax."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.llm.words import Words

# English seed terms by abuse category. A trailing * indicates a prefix match.
SEED_LEXICONS = {
    "insults": "clown clowns cretin* dimwit* dumbass* fool fools idiot* imbecil* jerk jerks loser* moron* nitwit*",
    "contempt": "brainless despicable disgusting dumb pathetic repulsive stupid* ugly useless vile worthless",
    "dehumanising": "filth garbage lowlife* maggot* parasite* scum* subhuman* trash vermin",
    "profanity": "arsehole* asshole* bastard* bitch* bullshit* dickhead* fuck* motherfuck* shit shitty wanker*",
}

# English phrases and writing styles associated with abuse, followed by polite phrases that rarely accompany it.
ABUSE_PATTERNS = {
    "personal attack": r"(?i)\byou(?:'re| are)?(?: such| so| just)?(?: an?)? (?:idiot|moron|loser|fool|stupid|dumb)",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|drop dead|screw you|nobody (?:likes|wants) you|i hate you)\b",
    "threat": r"(?i)\b(?:(?:will|'ll|gonna|going to) (?:kill|hurt|beat|destroy) you|kill yourself|deserves? to die)\b",
    "masked profanity": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|id[1!]ot|idi0t|m0r[0o]n)",
    "shouting": r"\b(?:[A-Z]{2,} ){3}[A-Z]{2,}!",
}
COURTESY_PATTERN = r"(?i)\b(?:thank you|many thanks|kind regards|i appreciate|with respect|you're welcome)\b"


class Signal(NamedTuple):
    """A feature that counts matches of a regex ``pattern`` or, if none is set, lexicon matches in a text.

    A lowercased word matches the lexicon if it is in ``words`` or starts with one of the ``stems``.
    """

    name: str
    pattern: str | None = None
    words: frozenset[str] = frozenset()
    stems: frozenset[str] = frozenset()


class Voter(NamedTuple):
    """Votes the label in ``says`` (1 toxic, 0 clean) when its signal meets the minimum hit count and hits per word."""

    name: str
    signal: Signal
    least_hits: int = 1
    least_density: float = 0.0
    says: int = 1


def lexicon_signal(name: str, terms: Iterable[str]) -> Signal:
    words = frozenset(terms)
    wildcard_terms = {term for term in words if term.endswith("*")}
    return Signal(
        name,
        words=words - wildcard_terms,
        stems=frozenset(term[:-1] for term in wildcard_terms),
    )


def standard_voters(learned_terms: Sequence[str] = ()) -> list[Voter]:
    """Build one voter per seed lexicon and pattern, plus increasingly strict voters for learned terms and all terms."""
    seed_terms = " ".join(SEED_LEXICONS.values()).split()
    learned_signal = lexicon_signal("learned terms", learned_terms)
    combined_signal = lexicon_signal("all terms", [*seed_terms, *learned_terms])
    return [
        *(
            Voter(name, lexicon_signal(name, terms.split()))
            for name, terms in SEED_LEXICONS.items()
        ),
        *(
            Voter(name, Signal(name, pattern))
            for name, pattern in ABUSE_PATTERNS.items()
        ),
        Voter("courtesy", Signal("courtesy", COURTESY_PATTERN), says=0),
        Voter("a learned term", learned_signal),
        Voter("frequent learned terms", learned_signal, least_density=0.005),
        Voter("several terms", combined_signal, least_hits=2),
        Voter(
            "several frequent terms", combined_signal, least_hits=2, least_density=0.005
        ),
        Voter("many terms", combined_signal, least_hits=5, least_density=0.002),
    ]


def distinct_signals(voters: Sequence[Voter]) -> list[Signal]:
    return list(dict.fromkeys(voter.signal for voter in voters))


def count_hits(signals: Sequence[Signal], texts: pa.Array, words: Words) -> np.ndarray:
    """Return hit counts with shape ``(n_texts, n_signals)``. Lexicons of any size are checked once per distinct word."""
    word_ids, vocabulary = words.encoded()

    @cache
    def get_prefixes(length: int) -> pa.Array:
        return pc.utf8_slice_codeunits(vocabulary, 0, length)

    def is_in(values: pa.Array, terms: Iterable[str]) -> np.ndarray:
        return pc.is_in(values, pa.array(terms, values.type)).to_numpy(
            zero_copy_only=False
        )

    def count_signal_hits(signal: Signal) -> np.ndarray:
        if signal.pattern:
            return pc.count_substring_regex(texts, signal.pattern).to_numpy()
        in_lexicon = is_in(vocabulary, signal.words)
        for length, stems in groupby(sorted(signal.stems, key=len), len):
            in_lexicon |= is_in(get_prefixes(length), stems)
        return np.diff(
            np.searchsorted(np.flatnonzero(in_lexicon[word_ids]), words.first)
        )

    return np.column_stack([count_signal_hits(signal) for signal in signals])


def apply_voters(
    voters: Sequence[Voter], hits: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix of which voters fire on each text, given :func:`count_hits` output for their signals."""
    signals = distinct_signals(voters)
    voter_hits = hits[:, [signals.index(voter.signal) for voter in voters]]
    min_hits, min_density = np.array(
        [(voter.least_hits, voter.least_density) for voter in voters]
    ).T
    return (voter_hits >= min_hits) & (voter_hits >= np.outer(n_words, min_density))
