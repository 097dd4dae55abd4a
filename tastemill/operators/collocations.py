"""Detect two-word collocations by scoring every bigram in a corpus with Dunning's log-likelihood ratio."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.columns import with_optimizer_barrier
from tastemill.functions.text import (
    word_cloud_tokens,
    is_number,
    singular_stem,
    without_possessive,
)
from tastemill.operators.corpus import merge_plurals, compute_word_cloud_weights
from tastemill.operators.skew import isolated_lookup, lookup
from tastemill.runtime import materialize, store

# Bigrams that score above this threshold are treated as phrases.
PHRASE_SCORE_THRESHOLD = 30.0


class PairCounts(NamedTuple):
    """Unigram and bigram counts.

    ``words`` and ``pairs`` are ``(stem, term, n)``, with plurals merged. ``n_words`` is the sum of the unigram counts.
    """

    words: DataFrame
    pairs: DataFrame
    n_words: int

    @classmethod
    def of(
        cls, texts: DataFrame, stop_words: DataFrame, text_column: str = "synopsis"
    ) -> PairCounts:
        """Count unigrams and bigrams in a single pass, tokenizing as :func:`.corpus.word_frequencies` does.

        A bigram can span punctuation and numbers, but not a stop word or a document boundary.
        """
        tokens = F.transform(word_cloud_tokens(F.col(text_column)), without_possessive)
        tokenized = texts.select(
            with_optimizer_barrier(
                F.filter(tokens, lambda word: ~is_number(word))
            ).alias("words")
        )
        # A document's last word is paired with null, so unigram counts can be derived from the same aggregation.
        bigrams = tokenized.selectExpr(
            "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (word, next)"
        )
        counts = materialize(bigrams.groupBy("word", "next").count())
        counts = isolated_lookup(counts, stop_words.select("word"), "word", "left_anti")
        pairs = lookup(
            counts.dropna(), stop_words.selectExpr("word AS next"), "next", "left_anti"
        )
        words, metrics = store(
            merge_plurals(counts), n_words=F.expr("coalesce(sum(n), 0)")
        )
        return cls(
            words,
            merge_plurals(pairs.withColumn("word", F.concat_ws(" ", "word", "next"))),
            metrics["n_words"],
        )

    def scored(self) -> DataFrame:
        """Return ``(term, n, score)`` for each bigram, with the stems of its ``first`` and ``second`` words.

        The score is two-sided: it measures how far the count deviates from that expected under independence.
        """
        bigrams = self.pairs
        for side, index in (("first", 1), ("second", -1)):
            stemmed = bigrams.withColumn(
                side, singular_stem(F.substring_index("term", " ", index))
            )
            bigrams = lookup(
                stemmed,
                self.words.selectExpr(f"stem AS {side}", f"n AS n_{side}"),
                side,
            )
        score = log_likelihood_ratio(
            F.col("n"), F.col("n_first"), F.col("n_second"), F.lit(self.n_words)
        )
        return bigrams.select("term", "n", score.alias("score"), "first", "second")


def log_likelihood_ratio(
    n_both: Column, n_first: Column, n_second: Column, total: Column
) -> Column:
    """Compute the G statistic of a 2x2 contingency table (Dunning, 1993), or 0 if either event always occurs."""
    # All cells have the same absolute residual. Reusing it keeps the largest cell's term precise in a large corpus.
    residual = n_both - n_first / total * n_second
    cells = (
        (n_both, residual, n_first, n_second),
        (n_first - n_both, -residual, n_first, total - n_second),
        (n_second - n_both, -residual, total - n_first, n_second),
        (
            total - n_first - n_second + n_both,
            residual,
            total - n_first,
            total - n_second,
        ),
    )
    terms = (
        F.when(n > 0, n * F.log1p(diff / (n_row / total * n_col))).otherwise(0)
        for n, diff, n_row, n_col in cells
    )
    return F.when((n_first == total) | (n_second == total), 0.0).otherwise(
        2 * sum(terms)
    )


def words_and_phrases(
    texts: DataFrame,
    stop_words: DataFrame,
    text_column: str = "synopsis",
    max_terms: int = 5000,
    phrase_score: float = PHRASE_SCORE_THRESHOLD,
) -> DataFrame:
    """Rank words and phrases together for a word cloud, returning ``(term, place, n, weight, score)``.

    A phrase's count is subtracted from both of its words, and words with no remaining occurrences are dropped.
    ``score`` is null for single words.
    """
    counts = PairCounts.of(texts, stop_words, text_column)
    phrases = materialize(counts.scored().filter(F.col("score") > phrase_score))
    in_phrase_counts = (
        phrases.selectExpr("explode(array(first, second)) AS stem", "n")
        .groupBy("stem")
        .agg(F.expr("sum(n) used"))
    )
    unigrams = counts.words.join(in_phrase_counts, "stem", "left").selectExpr(
        "term", "n - coalesce(used, 0) AS n"
    )
    terms = unigrams.filter("n > 0").unionByName(
        phrases.select("term", "n", "score"), allowMissingColumns=True
    )
    return compute_word_cloud_weights(terms, max_terms).select(
        "term", "place", "n", "weight", "score"
    )
