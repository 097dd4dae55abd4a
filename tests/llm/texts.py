"""Synthetic test data: random prose and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from itertools import product

SCHEMA = "doc_id bigint, text string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "key Key_ _their_key id overlap more digest drops line position cell score fingerprint size length".split()

FUNCTION_WORDS = "the of and to a in is that for it".split()
SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()


def make_prose(
    seed: int, n_words: int, function_words: list[str] = FUNCTION_WORDS
) -> str:
    """Generate sentences in which about a third of the words are function words and the rest are pseudowords."""
    rng = random.Random(seed)
    words = []
    for i in range(n_words):
        pseudoword = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))
        word = rng.choice(function_words) if rng.random() < 0.35 else pseudoword
        words.append(
            word.capitalize() if i % 12 == 0 else f"{word}." if i % 12 == 11 else word
        )
    return " ".join(words)


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, short, non-ASCII and very long texts, plus null ids, a duplicate row and a duplicate id."""
    texts = [
        None,
        None,
        "",
        " \t\r\n\v\f",
        "\n\n",
        "One",
        "TWO  words",
        "É ß İ 漢字 😀 \x00 \x1c end",
        make_prose(-1, 30_000),
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_row = (first_id + 100, make_prose(-2, 40))
    return [
        *rows,
        (None, make_prose(-3, 40)),
        (None, None),
        duplicate_row,
        duplicate_row,
        (first_id + 100, make_prose(-4, 40)),
    ]


def enumerate_texts(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(letters)
        for length in range(max_length + 1)
        for letters in product(alphabet, repeat=length)
    ]


def make_junk_variants(text: str) -> list[str]:
    """Return four low-quality variants of the text: symbol spam, all caps, a navigation menu and repeated words."""
    words = text.split()
    menu = " | ".join(word for word in words if word.lower() not in FUNCTION_WORDS)
    repeated_words = " ".join(word for word in words[::20] for _ in range(20))
    return ["### ".join(words), "!! ".join(words).upper(), menu, repeated_words]


def make_abusive_text(seed: int, n_words: int, terms: list[str]) -> str:
    """Generate prose and insert two of the given abusive terms, plus one more for every forty words."""
    rng = random.Random(seed)
    words = make_prose(seed, n_words).split()
    for _ in range(2 + n_words // 40):
        words.insert(rng.randrange(len(words)), rng.choice(terms))
    return " ".join(words)
