"""Batch text metrics shared by the quality rules and the quality classifier. These run on the executors."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.llm.words import Words, to_utf8_buffer

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "punctuation",
    "exclamation",
    "symbol",
    "control",
)
PROSE_PUNCTUATION = ".,;:'\"-?()"


def character_class(character: str) -> str:
    category = unicodedata.category(character)
    if category in ("Lu", "Lt"):
        return "capital"
    if character.isspace():
        return "space"
    if character in "!¡！":
        return "exclamation"
    if category[0] == "P":
        return (
            "punctuation"
            if character in PROSE_PUNCTUATION or not character.isascii()
            else "symbol"
        )
    return {"L": "letter", "M": "letter", "N": "digit", "S": "symbol"}.get(
        category[0], "control"
    )


def character_histograms(texts: pa.Array) -> np.ndarray:
    """Return one row per text with a count for each of the ``CHARACTER_CLASSES``."""
    code_points = np.frombuffer(
        to_utf8_buffer(texts)[0].decode().encode("utf-32-le"), "<u4"
    )
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(unique_code_points.max(initial=0) + 1, np.int8)
    class_lookup[unique_code_points] = [
        CHARACTER_CLASSES.index(character_class(chr(cp))) for cp in unique_code_points
    ]
    row_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), pc.utf8_length(texts).to_numpy()
    )
    return histograms(
        row_ids, class_lookup[code_points], len(texts), len(CHARACTER_CLASSES)
    )


def histograms(
    row_ids: np.ndarray, bins: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    return np.bincount(row_ids * n_bins + bins, minlength=n_rows * n_bins).reshape(
        n_rows, n_bins
    )


def count_repeated_ngram_words(words: Words, ngram_size: int) -> np.ndarray:
    """Count the words in each text covered by n-grams of ``ngram_size`` words that repeat within that text.

    An n-gram can only repeat if both its halves do. This uses prefix doubling: each round derives collision-free ids
    for longer n-grams from the ids of their halves, and prunes those that occur only once.
    """
    row_ids, (word_ids, vocabulary) = words.owners(), words.encoded()
    n_words = len(word_ids)
    starts, ngram_ids = _filter_repeated_ngrams(
        np.arange(n_words), row_ids * len(vocabulary) + word_ids
    )
    current_size = 1
    while current_size < ngram_size:
        step = min(current_size, ngram_size - current_size)
        id_by_position = np.full(n_words + step, -1)
        id_by_position[starts] = ngram_ids
        suffix_ids = id_by_position[starts + step]
        valid = (suffix_ids >= 0) & (starts + step < words.first[row_ids[starts] + 1])
        starts, ngram_ids = _filter_repeated_ngrams(
            starts[valid], ngram_ids[valid] * n_words + suffix_ids[valid]
        )
        current_size += step
    is_covered = np.zeros(n_words, bool)
    for offset in range(ngram_size):
        is_covered[starts + offset] = True
    return words.per_text(is_covered)


def _filter_repeated_ngrams(
    starts: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    _, ngram_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_repeated = counts[ngram_ids] > 1
    return starts[is_repeated], ngram_ids[is_repeated]
