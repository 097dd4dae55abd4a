"""Tokenization, term counts and vocabularies. Documents are never truncated and no terms are pruned."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemill.functions.columns import with_optimizer_barrier
from tastemill.functions.text import (
    word_cloud_tokens,
    is_number,
    is_token,
    letter_runs,
    singular_stem,
    without_possessive,
)
from tastemill.operators.ranking import number_rows, top_k
from tastemill.operators.skew import isolated_lookup
from tastemill.runtime import small_frame, store

# Domain-specific stop words: terms common to all kinds of synopses, and site names from source attributions.
SYNOPSIS_STOP_WORDS = (
    "source",
    "one",
    "two",
    "three",
    "world",
    "new",
    "now",
    "episode",
    "episodes",
    "also",
    "however",
    "even",
    "dvd",
    "school",
    "anime",
    "anidb",
    "animation",
    "must",
    "another",
    "ann",
)

MAX_INLINE_STOP_WORDS = 10_000


@dataclass(frozen=True)
class Tokenizer:
    """Splits documents into terms and removes stop words. ``stop_words`` is a DataFrame with a ``word`` column."""

    stop_words: DataFrame
    extra_stop_words: Sequence[str] = SYNOPSIS_STOP_WORDS
    text_column: str = "synopsis"
    key: str = "anime_id"
    split: Callable[[Column], Column] = letter_runs

    def occurrences(self, texts: DataFrame) -> DataFrame:
        """Return one ``(key, position, term)`` row per token."""
        raw_tokens = texts.select(
            self.key,
            F.posexplode(self.split(F.col(self.text_column))).alias("position", "term"),
        )
        tokens = raw_tokens.filter(
            is_token(F.col("term")) & ~F.col("term").isin(*self.extra_stop_words)
        )
        return isolated_lookup(
            tokens, self.stop_words.selectExpr("word AS term"), "term", "left_anti"
        )

    def token_lists(self, texts: DataFrame) -> DataFrame:
        """Return ``(key, tokens, n_tokens)``, preserving token order. Only very large stop lists need a shuffle."""
        stop_list = [
            row.word
            for row in self.stop_words.limit(MAX_INLINE_STOP_WORDS + 1).collect()
        ]
        if len(stop_list) <= MAX_INLINE_STOP_WORDS:
            raw_tokens = F.filter(
                self.split(F.coalesce(self.text_column, F.lit(""))), is_token
            )
            remover = StopWordsRemover(
                inputCol="runs",
                outputCol="tokens",
                stopWords=[*stop_list, *self.extra_stop_words],
                caseSensitive=True,
            )
            tokenized = remover.transform(
                texts.select(self.key, raw_tokens.alias("runs"))
            )
        else:
            ordered_tokens = F.expr(
                "sort_array(collect_list(struct(position, term))).term AS tokens"
            )
            with_tokens = self.occurrences(texts).groupBy(self.key).agg(ordered_tokens)
            tokenized = texts.select(self.key).join(with_tokens, self.key, "left")
            tokenized = tokenized.withColumn("tokens", F.coalesce("tokens", F.array()))
        return tokenized.select(self.key, "tokens", F.size("tokens").alias("n_tokens"))

    def bag_of_words(self, texts: DataFrame) -> DataFrame:
        """Return term frequencies ``(key, term, n)`` by run-length encoding each document's sorted tokens."""
        sorted_tokens = self.token_lists(texts).select(
            self.key, with_optimizer_barrier(F.sort_array("tokens")).alias("tokens")
        )
        run_ends = "array_compact(transform(tokens, (term, at) -> IF(term <=> get(tokens, at + 1), NULL, at)))"
        encode_run = "(last, at) -> struct(tokens[last] AS term, bigint(last - coalesce(get(ends, at - 1), -1)) AS n)"
        with_run_ends = sorted_tokens.withColumn(
            "ends", with_optimizer_barrier(F.expr(run_ends))
        )
        return with_run_ends.select(
            self.key, F.expr(f"inline(transform(ends, {encode_run}))")
        )


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return MLlib's English stop words as a DataFrame, plus the tokenized fragments of contractions like "didn't"."""
    words = StopWordsRemover.loadDefaultStopWords("english")
    fragments = (fragment for word in words for fragment in word.split("'"))
    return small_frame(
        spark, [(word,) for word in sorted({*words, *fragments})], "word string"
    )


def count_terms(bag_of_words: DataFrame) -> DataFrame:
    """Return ``(term, doc_freq, n)``: the document frequency and total count of each term."""
    return bag_of_words.groupBy("term").agg(
        F.count("*").alias("doc_freq"), F.sum("n").alias("n")
    )


def vocabulary(bag_of_words: DataFrame) -> DataFrame:
    """Return the result of :func:`count_terms` with a contiguous, zero-based ``term_id``."""
    return number_rows(count_terms(bag_of_words), [], "term_id", start=0).rows.select(
        "term", "term_id", "doc_freq", "n"
    )


def approx_top_terms(
    occurrences: DataFrame, n_terms: int = 100, max_items_tracked: int = 40_000
) -> DataFrame:
    """Estimate the most frequent terms with a fixed-size sketch, returning ``(term, place, n_estimate)``.

    The sketch avoids shuffling the vocabulary. At the default size, the count error is below 0.01% of the total
    token count. Falls back to exact counts only if too few terms exceed that error bound.
    """
    order = [F.desc("n_estimate"), "term"]
    sketch_result = occurrences.agg(
        F.expr(f"approx_top_k(term, {n_terms}, {max_items_tracked}) AS found")
    )
    estimates, metrics = store(
        sketch_result.select(F.inline("found")).toDF("term", "n_estimate")
    )
    if metrics["n_rows"] < n_terms:
        estimates = occurrences.groupBy("term").agg(F.count("*").alias("n_estimate"))
    return top_k(estimates, [], order, n_terms).select("term", "place", "n_estimate")


def word_frequencies(
    texts: DataFrame,
    stop_words: DataFrame,
    text_column: str = "synopsis",
    max_words: int = 5000,
) -> DataFrame:
    """Return ``(term, place, n, weight)`` for a word cloud, with weights relative to the most frequent word.

    Strips possessives, drops numbers and stop words, and merges each plural into its singular if both occur.
    """
    raw_counts = (
        texts.select(F.explode(word_cloud_tokens(F.col(text_column))).alias("word"))
        .groupBy("word")
        .count()
    )
    # Block predicate pushdown: below the aggregation, the following filters would run once per occurrence.
    words = raw_counts.withColumn(
        "word", with_optimizer_barrier(without_possessive(F.col("word")))
    )
    filtered_words = words.filter(~is_number(F.col("word"))).join(
        stop_words, "word", "left_anti"
    )
    return compute_word_cloud_weights(merge_plurals(filtered_words), max_words).select(
        "term", "place", "n", "weight"
    )


def merge_plurals(word_counts: DataFrame) -> DataFrame:
    """Aggregate ``(word, count)`` by stem into ``(stem, term, n)``.

    A stem has at most two word forms. If both occur, the singular is used as ``term``.
    """
    by_stem = word_counts.groupBy(singular_stem(F.col("word")).alias("stem"))
    return by_stem.agg(F.min("word").alias("term"), F.sum("count").alias("n"))


def compute_word_cloud_weights(terms: DataFrame, max_terms: int) -> DataFrame:
    """Return the most frequent ``(term, n)`` rows with their rank (``place``) and max-normalized ``weight``."""
    top_terms = top_k(terms, [], [F.desc("n"), "term"], max_terms)
    return top_terms.withColumn(
        "weight", F.col("n") / F.max("n").over(Window.partitionBy())
    )
