"""Quality rules that compare a document's character and common-word distributions with its language's reference.

The first pass counts words to find each language's most common ones, and the second reduces each text to two small
histograms. Reference distributions and Jensen-Shannon distances are computed from those without rescanning the text.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.frames import arrow_batch_udf, map_batches, text_or_empty
from tastemill.llm.measures import (
    CHARACTER_CLASSES,
    character_histograms,
    histograms,
    count_repeated_ngram_words,
)
from tastemill.llm.words import (
    NOT_SPACE,
    matrix_to_list_array,
    tokenize_words,
    split_words,
    to_struct_array,
)
from tastemill.operators.ranking import top_k
from tastemill.operators.skew import lookup
from tastemill.runtime import materialize

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
PROFILE_TYPE = ", ".join(
    [
        *(f"{name} bigint" for name in COUNTS),
        "characters array<bigint>",
        "words array<bigint>",
    ]
)


class QualityThresholds(NamedTuple):
    """Thresholds a document must meet to be kept. Distances range from 0 to 1."""

    least_words: int = 20
    most_repeated_percent: int = 30
    character_distance: float = 0.15
    word_distance: float = 0.30
    n_common_words: int = 16
    # Widen the thresholds by this multiple of the expected divergence to allow for sampling noise in short texts.
    chance_allowance: float = 2.0
    # Minimum word counts for a meaningful per-document word histogram and per-language reference, respectively.
    least_words_for_histogram: int = 50
    least_reference_words: int = 2000


def evaluate_quality(
    docs: DataFrame,
    rules: QualityThresholds = QualityThresholds(),
    trusted_docs: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return each row's id, five counts, ``base_failed``, ``kept``, ``character_distance`` and ``word_distance``.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in
    8-grams that occur at least twice). Documents with too few words or too many repeated words fail the base rules.
    A document is kept if it passes the base rules and neither distance exceeds its threshold.

    Reference distributions come from ``trusted_docs`` if given, otherwise from all of ``docs``. They are computed twice,
    the second time excluding documents rejected by the first. Word frequency ties are broken in code point order.
    If a document's language is null or has too little text, it is compared with the character distribution of all
    languages and its ``word_distance`` is null, as it is for short documents. A null text is treated as empty, has null
    distances and fails. Null ids are passed through and duplicate rows are preserved.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    columns = [
        F.col(language_column).cast("string").alias("language"),
        text_or_empty(text_column).alias("text"),
    ]
    df = docs.select(F.col(id_column).alias("id"), *columns)
    top_words = common_words(
        df if trusted_docs is None else trusted_docs.select(*columns),
        rules.n_common_words,
    )
    profiles = _build_profiles(df, top_words, rules)
    reference_profiles = (
        profiles
        if trusted_docs is None
        else _build_profiles(trusted_docs.select(*columns), top_words, rules)
    )

    inliers = _evaluate_profiles(
        reference_profiles, reference_profiles.filter("NOT base_failed"), rules
    ).filter("kept")
    evaluated = _evaluate_profiles(profiles, inliers, rules).withColumnRenamed(
        "id", id_column
    )
    return evaluated.select(
        id_column, *COUNTS, "base_failed", "kept", "character_distance", "word_distance"
    )


def common_words(df: DataFrame, n_words: int) -> DataFrame:
    """Return the most frequent words in ``text`` per ``language``, space-separated in rank order, as ``common``."""
    texts = df.filter("language IS NOT NULL").select("language", "text")
    partial_counts = map_batches(
        texts, _count_words, "language string, word string, n bigint"
    )
    counts = partial_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))
    top_words = top_k(counts, ["language"], [F.desc("n"), "word"], n_words).groupBy(
        "language"
    )
    sorted_words = F.expr("sort_array(collect_list(struct(place, word))).word")
    return materialize(top_words.agg(F.array_join(sorted_words, " ").alias("common")))


def jensen_shannon_distance(counts_column: str, reference_column: str) -> Column:
    """Return the base-2 Jensen-Shannon distance between two histograms, or null if either is null or empty."""

    def normalise(name: str) -> str:
        total = f"aggregate({name}, 0D, (total, n) -> total + n)"
        return f"transform(array({total}), total -> transform({name}, n -> try_divide(n, total)))[0]"

    kl_terms = "IF(p = 0, 0, p * log2(2 * p / (p + q))) + IF(q = 0, 0, q * log2(2 * q / (p + q)))"
    terms = f"zip_with({normalise(counts_column)}, {normalise(reference_column)}, (p, q) -> {kl_terms})"
    return F.expr(
        f"sqrt(abs(aggregate({terms}, 0D, (total, term) -> total + term)) / 2)"
    )


def _build_profiles(
    df: DataFrame, top_words: DataFrame, rules: QualityThresholds
) -> DataFrame:
    profile_udf = arrow_batch_udf(
        df.sparkSession,
        partial(_profile_batch, n_common=rules.n_common_words),
        PROFILE_TYPE,
    )
    profiled = lookup(df, top_words, "language", "left").withColumn(
        "profile",
        profile_udf(F.struct("text", F.coalesce("common", F.lit("")).alias("common"))),
    )
    fails_base_rules = f"n_words < {rules.least_words} OR 100 * n_repeat_words > {rules.most_repeated_percent} * n_words"
    flattened = profiled.select(*df.drop("text").columns, "profile.*")
    return materialize(flattened.withColumn("base_failed", F.expr(fails_base_rules)))


def _evaluate_profiles(
    profiles: DataFrame, reference_profiles: DataFrame, rules: QualityThresholds
) -> DataFrame:
    """Compare each profile with the summed histograms of the ``reference_profiles`` for its language."""
    n_classes = len(CHARACTER_CLASSES)
    references = materialize(
        reference_profiles.groupBy("language").agg(
            F.sum("n_words").alias("n_words"),
            _sum_histograms("characters", n_classes).alias("usual_characters"),
            _sum_histograms("words", rules.n_common_words + 1).alias("usual_words"),
        )
    )
    global_histogram = F.lit(
        [
            count or 0
            for count in references.agg(
                _sum_histograms("usual_characters", n_classes)
            ).first()[0]
        ]
    )
    valid_references = references.filter(
        F.col("n_words") >= rules.least_reference_words
    ).drop("n_words")
    has_enough_words = F.col("n_words") >= rules.least_words_for_histogram

    def is_within_threshold(
        distance_column: str,
        threshold: float,
        degrees_of_freedom: int,
        n_samples: Column,
    ) -> Column:
        noise_allowance = F.try_divide(
            F.lit(rules.chance_allowance * degrees_of_freedom / (8 * math.log(2))),
            n_samples,
        )
        return F.coalesce(
            F.col(distance_column) <= F.sqrt(threshold**2 + noise_allowance),
            F.lit(True),
        )

    # Characters within a word are correlated, so the word count approximates the effective sample size.
    characters_pass = is_within_threshold(
        "character_distance", rules.character_distance, n_classes - 1, F.col("n_words")
    )
    words_pass = is_within_threshold(
        "word_distance", rules.word_distance, rules.n_common_words, F.col("n_words")
    )
    return (
        lookup(profiles, valid_references, "language", "left")
        .withColumn(
            "usual_characters", F.coalesce("usual_characters", global_histogram)
        )
        .withColumn(
            "character_distance",
            jensen_shannon_distance("characters", "usual_characters"),
        )
        .withColumn(
            "word_distance",
            F.when(has_enough_words, jensen_shannon_distance("words", "usual_words")),
        )
        .withColumn("kept", ~F.col("base_failed") & characters_pass & words_pass)
        .drop("usual_characters", "usual_words")
    )


def _sum_histograms(column: str, n_bins: int) -> Column:
    return F.expr(f"array({', '.join(f'sum({column}[{i}])' for i in range(n_bins))})")


def _count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    languages = batch["language"].dictionary_encode()
    words = tokenize_words(batch["text"])
    word_ids, vocabulary = words.encoded()
    counts = pc.value_counts(
        languages.indices.to_numpy().astype(np.int64)[words.owners()] << 32 | word_ids
    )
    language_idx, word_idx = np.divmod(counts.field("values").to_numpy(), 1 << 32)
    columns = [
        languages.dictionary.take(language_idx),
        vocabulary.take(word_idx).cast(pa.string()),
        counts.field("counts"),
    ]
    return pa.record_batch(columns, ["language", "word", "n"])


def _profile_batch(batch: pa.StructArray, n_common: int) -> pa.Array:
    texts, top_words = batch.flatten()
    words = split_words(texts, NOT_SPACE)
    return to_struct_array(
        n_words=words.counts(),
        word_chars=words.per_text(pc.utf8_length(words.values).to_numpy()),
        n_symbols=pc.count_substring_regex(texts, SYMBOLS).cast(pa.int64()),
        n_dup_lines=pa.array(
            map(_count_duplicate_lines, texts.cast(pa.large_binary()).to_pylist()),
            pa.int64(),
        ),
        n_repeat_words=count_repeated_ngram_words(words, WINDOW_WORDS),
        characters=matrix_to_list_array(character_histograms(texts)),
        words=matrix_to_list_array(_word_histograms(texts, top_words, n_common)),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _word_histograms(texts: pa.Array, top_words: pa.Array, n_common: int) -> np.ndarray:
    """Return a histogram per text, with a bin for each of its language's common words and a final bin for the rest."""
    word_lists = top_words.dictionary_encode()
    words = tokenize_words(texts)
    common_tokens = split_words(word_lists.dictionary, NOT_SPACE)
    word_ids, common_vocabulary = common_tokens.encoded()
    bin_lookup = np.full(
        (len(word_lists.dictionary), len(common_vocabulary) + 1), n_common
    )
    bin_lookup[common_tokens.owners(), word_ids] = (
        np.arange(len(word_ids)) - common_tokens.first[common_tokens.owners()]
    )
    word_idx = pc.index_in(words.values, common_vocabulary).fill_null(-1).to_numpy()
    text_idx = words.owners()
    return histograms(
        text_idx,
        bin_lookup[word_lists.indices.to_numpy()[text_idx], word_idx],
        len(texts),
        n_common + 1,
    )
