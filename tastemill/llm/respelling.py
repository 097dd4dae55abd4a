"""Spelling normalisation: replace each variant in a text with its group's canonical spelling (``root``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.frames import ascii_lower, text_or_empty
from tastemill.llm.spelling import LETTERS
from tastemill.operators.skew import lookup
from tastemill.runtime import materialize


def normalise_spelling(
    docs: DataFrame,
    groups: DataFrame,
    letters: str = LETTERS,
    text_column: str = "text",
) -> DataFrame:
    """Replace whole-word matches of each ``word`` in ``groups`` with its ``root``, preserving all other columns.

    ``groups`` is the output of :func:`tastemill.llm.spelling.group_variants`, or a trusted subset of it. A word with
    multiple roots uses the first in code point order. Case is preserved for capitalised and all-uppercase words.
    Everything else is unchanged, including null and empty texts, except that invalid UTF-8 bytes in an edited text
    become replacement characters. Texts are never truncated, and duplicate rows get the same edits.
    """
    variants = materialize(
        groups.filter("word != root").groupBy("word").agg(F.min("root").alias("root"))
    )
    text = text_or_empty(text_column)
    digest = F.sha2(text, 256).alias("digest")
    tokenized = docs.select(
        digest, _split_words_and_separators(text, letters).alias("runs")
    )
    tokens = tokenized.select("digest", F.posexplode("runs").alias("at", "run"))
    misspelled = lookup(
        tokens.withColumn("word", ascii_lower(F.col("run"))), variants, "word"
    )
    cased_root = """CASE WHEN left(run, 1) = left(word, 1) THEN root WHEN run = upper(run) THEN upper(root)
        ELSE concat(upper(left(root, 1)), substring(root, 2)) END"""
    edits = misspelled.groupBy("digest").agg(
        F.expr(f"sort_array(collect_set(struct(at, {cased_root} AS run))) AS edits")
    )

    joined = lookup(
        docs.select(F.struct("*").alias("row"), digest),
        materialize(edits),
        "digest",
        "left",
    )
    original = F.col("row")[text_column]
    # Bind the tokens to a lambda argument so the text is split once, not once per edit.
    edited = F.transform(
        F.array(_split_words_and_separators(F.make_valid_utf8(original), letters)),
        _apply_edits,
    )[0]
    normalised = F.when(F.isnull("edits"), original).otherwise(edited)
    return joined.select(
        F.col("row").withField(f"`{text_column}`", normalised).alias("row")
    ).select("row.*")


def _split_words_and_separators(text: Column, letters: str) -> Column:
    """Split text into alternating word and separator tokens, preserving order."""
    return F.regexp_extract_all(text, F.lit(f"{letters}++|[^{letters}]++"), 0)


def _apply_edits(runs: Column) -> Column:
    """Apply the sorted ``edits`` to the tokens in ``runs`` and concatenate them, in time linear in the text length."""

    def build_segment(edit: Column, i: Column) -> Column:
        stop = F.coalesce(F.get("edits", i + 1)["at"], F.size(runs))
        return F.concat_ws(
            "", edit["run"], F.slice(runs, edit["at"] + 2, stop - edit["at"] - 1)
        )

    return F.concat_ws(
        "",
        F.slice(runs, 1, F.col("edits")[0]["at"]),
        F.transform("edits", build_segment),
    )
