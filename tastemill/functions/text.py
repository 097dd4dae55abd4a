"""Expressions for tokenising and normalising text."""

from __future__ import annotations

import unicodedata
from itertools import chain

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MIN_TOKEN_LENGTH = 2
MAX_TOKEN_LENGTH = 15

# Unicode has nonspacing marks only in its first two planes and among the variation selectors.
_COMBINING_MARK_RANGES = range(0x300, 0x20000), range(0xE0100, 0xE01F0)
_STRIP_MARKS_TABLE = dict.fromkeys(
    cp for cp in chain(*_COMBINING_MARK_RANGES) if unicodedata.category(chr(cp)) == "Mn"
)


def _strip_combining_marks(texts: pd.Series) -> pd.Series:
    return (
        texts.str.normalize("NFD")
        .str.translate(_STRIP_MARKS_TABLE)
        .str.normalize("NFC")
    )


def strip_accents(text: Column) -> Column:
    """Strip accents by decomposing to NFD, dropping nonspacing marks and recomposing to NFC.

    Spark has no built-in Unicode normalisation, so this uses a pandas UDF. Only non-ASCII text is sent to Python.
    """
    non_ascii_text = F.when(F.octet_length(text) > F.length(text), text)
    return F.coalesce(
        F.pandas_udf(_strip_combining_marks, StringType())(non_ascii_text), text
    )


def letter_runs(text: Column) -> Column:
    """Lowercase the text, remove ``,.!?`` and accents, and split it into tokens of letters and underscores."""
    return F.split(
        strip_accents(F.regexp_replace(F.lower(text), "[,.!?]", "")), r"[^\p{L}_]+"
    )


def whitespace_tokens(text: Column) -> Column:
    """Lowercase the text and split it on whitespace, leaving punctuation attached to tokens."""
    return F.split(F.lower(text), r"(?U)\s+")


def is_token(run: Column) -> Column:
    """Check that a token is a valid topic model term: within the length limits and without a leading underscore."""
    return F.length(run).between(MIN_TOKEN_LENGTH, MAX_TOKEN_LENGTH) & ~run.startswith(
        "_"
    )


def word_cloud_tokens(text: Column) -> Column:
    """Extract lowercase tokens for a word cloud, preserving accents, digits and internal apostrophes."""
    return F.regexp_extract_all(
        F.lower(text), F.lit(r"[\p{L}\p{N}_][\p{L}\p{N}_']*"), 0
    )


def without_possessive(word: Column) -> Column:
    return F.when(word.endswith("'s"), F.left(word, F.length(word) - 2)).otherwise(word)


def is_number(word: Column) -> Column:
    return word.rlike(r"\A\p{N}+\z")


def singular_stem(term: Column) -> Column:
    """Strip a trailing ``s`` unless the term ends in ``ss``."""
    return F.when(
        term.endswith("s") & ~term.endswith("ss"), F.left(term, F.length(term) - 1)
    ).otherwise(term)
