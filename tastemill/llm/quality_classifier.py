"""Document quality classifier that combines text scores with site-level priors using hierarchical empirical Bayes.

A linear model scores each text independently. The scores are then aggregated by site: each host's mean is shrunk
towards the global mean, and each path's mean towards its host's. The shrinkage strength at each level is estimated
from the between-site variance (Bühlmann and Straub, 1970).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.frames import (
    arrow_batch_udf,
    bounded_sample,
    aggregate_labels,
    text_or_empty,
)
from tastemill.llm.linear import fit_logistic, log_odds
from tastemill.llm.measures import (
    CHARACTER_CLASSES,
    character_histograms,
    count_repeated_ngram_words,
)
from tastemill.llm.words import NOT_SPACE, matrix_to_list_array, split_words
from tastemill.operators.skew import isolated_lookup, lookup
from tastemill.runtime import materialize

FEATURES = (
    *(f"root of the share of the character class {name}" for name in CHARACTER_CLASSES),
    "logarithm of the number of words",
    "logarithm of the mean word length",
    "share of short words",
    "share of words without a letter or digit",
    "share of words in repeated runs of four",
    "root of the lines per word",
)
SHORT_WORD = r"^\pL{1,3}[.,]?$"
MAX_EXAMPLES = 50_000
L2_PENALTY = 1.0
# Bounds on the prior strength, as a pseudo-count of documents. The upper bound represents no between-site variance.
LEAST_STRENGTH, MOST_STRENGTH = 1.0, 1e12
MIN_PRIOR = 1e-4


def url_levels(url_column: str) -> dict[str, Column]:
    """Return a URL's host without ``www.`` and its first path directory. Both are null for a malformed URL."""
    host, path = (F.try_parse_url(url_column, F.lit(part)) for part in ("HOST", "PATH"))
    return {
        "host": F.regexp_replace(F.lower(host), r"^www\.", ""),
        "path": F.regexp_extract(path, "^/([^/]*)/", 1),
    }


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    levels: Mapping[str, Column],
    threshold: float = 0.5,
    most_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Return each row's id, ``text_score``, a ``<level>_prior`` per level, the final ``score``, and ``kept``.

    ``levels`` defines the site hierarchy from the top down, e.g. :func:`url_levels`. The text model is trained on at
    most ``most_examples`` rows of ``labels``, where 1 means high quality; site statistics use all documents. Scores are
    the probability that a document is high quality, and it is kept if its score is at least ``threshold``.

    Null or blank texts score 0 and are excluded from site statistics. A null level falls back to the parent level's
    prior. Null labels are ignored and duplicates are averaged; unless both classes are present, every text gets the
    base rate. Null ids are passed through, and duplicate rows are each counted and returned.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    site_columns = [f"site_{depth}" for depth in range(len(levels))]
    features = arrow_batch_udf(docs.sparkSession, _extract_features, "array<float>")(
        text_or_empty(text_column)
    )
    featurized = materialize(
        docs.select(
            F.col(id_column).alias("id"),
            *(
                level.cast("string").alias(name)
                for name, level in zip(site_columns, levels.values(), strict=True)
            ),
            F.when(F.col(text_column).rlike(r"\S"), features).alias("features"),
        )
    )
    targets = aggregate_labels(labels, id_column, label_column)
    labelled = isolated_lookup(featurized.filter("features IS NOT NULL"), targets, "id")
    sample = bounded_sample(
        labelled.select("id", "features", "target"), "id", most_examples
    )
    examples = materialize(
        sample.select(array_to_vector("features").alias("features"), "target")
    )
    model = fit_logistic(examples, len(FEATURES), L2_PENALTY, standardise=True)

    logit = sum(
        (
            F.col("features")[i] * float(weight)
            for i, weight in enumerate(model.weights)
        ),
        model.intercept,
    )
    scored = featurized.select("id", *site_columns, logit.alias("odds")).withColumn(
        "text_score", _logistic(F.col("odds"))
    )
    prior_columns = [f"{name}_prior" for name in ("global", *levels)]
    prior = F.greatest(
        F.least(prior_columns[-1], F.lit(1 - MIN_PRIOR)), F.lit(MIN_PRIOR)
    )
    log_likelihood_ratio = F.col("odds") - log_odds(model.base_rate)
    scores = {
        "text_score": F.col("text_score"),
        **{name: F.col(name) for name in prior_columns[1:]},
    }
    scores["score"] = _logistic(log_likelihood_ratio + F.log(prior / (1 - prior)))
    rounded = [
        F.round(F.coalesce(score, F.lit(0.0)), 6).alias(name)
        for name, score in scores.items()
    ]
    result = with_site_priors(scored, "text_score", site_columns, prior_columns).select(
        F.col("id").alias(id_column), *rounded
    )
    return result.withColumn("kept", F.col("score") >= threshold)


def with_site_priors(
    df: DataFrame,
    outcome_column: str,
    site_columns: Sequence[str],
    prior_columns: Sequence[str],
) -> DataFrame:
    """Add the global mean of ``outcome_column`` and the posterior mean at each site level as ``prior_columns``.

    Site means are leave-one-out, so a row's own outcome is not counted as both evidence and prior.
    """
    leaf_stats = materialize(
        df.groupBy(*site_columns).agg(
            F.count(outcome_column).cast("double").alias("_n"),
            F.sum(outcome_column).alias("_sum"),
            F.sum(F.col(outcome_column) ** 2).alias("_squares"),
        )
    )
    global_mean = leaf_stats.selectExpr("try_divide(sum(_sum), sum(_n))").first()[0]
    df = df.withColumn(
        prior_columns[0], F.lit(0.5 if global_mean is None else global_mean)
    )
    for depth in range(1, len(site_columns) + 1):
        group_keys = list(site_columns[:depth])
        aggregations = [F.sum(name).alias(name) for name in ("_n", "_sum", "_squares")]
        site_stats = materialize(
            leaf_stats.dropna(subset=group_keys)
            .filter("_n > 0")
            .groupBy(*group_keys)
            .agg(*aggregations)
        )
        strength = prior_strength(site_stats, group_keys[:-1])
        leave_one_out_sum = F.col("_sum") - F.coalesce(outcome_column, F.lit(0.0))
        leave_one_out_count = F.col("_n") - F.col(outcome_column).isNotNull().cast(
            "int"
        )
        posterior = (leave_one_out_sum + strength * F.col(prior_columns[depth - 1])) / (
            leave_one_out_count + strength
        )
        df = lookup(df, site_stats.drop("_squares"), group_keys, "left")
        df = df.withColumn(
            prior_columns[depth], F.coalesce(posterior, prior_columns[depth - 1])
        ).drop("_n", "_sum")
    return df


def prior_strength(site_stats: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the parent mean's pseudo-count: the ratio of within-site variance to variance between sibling sites."""
    per_parent = site_stats.groupBy(*parent_keys).agg(
        F.expr("sum(_squares - _sum * _sum / _n) AS within"),
        F.expr("sum(_n - 1) AS within_freedom"),
        F.expr("sum(_sum * _sum / _n) - sum(_sum) * sum(_sum) / sum(_n) AS among"),
        F.expr("count(*) - 1 AS among_freedom"),
        F.expr("sum(_n) - sum(_n * _n) / sum(_n) AS scale"),
    )
    sums = per_parent.agg(
        *(F.sum(name).alias(name) for name in per_parent.drop(*parent_keys).columns)
    ).first()
    if not sums.within_freedom or sums.among_freedom <= 0:
        return MOST_STRENGTH
    within_var = sums.within / sums.within_freedom
    between_var = (sums.among - sums.among_freedom * within_var) / sums.scale
    return (
        min(max(within_var / between_var, LEAST_STRENGTH), MOST_STRENGTH)
        if between_var > 0
        else MOST_STRENGTH
    )


def _logistic(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def _extract_features(texts: pa.Array) -> pa.Array:
    char_counts = character_histograms(texts)
    words = split_words(texts, NOT_SPACE)
    word_ids, vocabulary = words.encoded()
    n_words = np.maximum(words.counts(), 1)

    def mean_per_word(vocabulary_values: pa.Array) -> np.ndarray:
        return (
            words.per_text(vocabulary_values.to_numpy(zero_copy_only=False)[word_ids])
            / n_words
        )

    columns = [
        np.sqrt(char_counts / np.maximum(char_counts.sum(axis=1, keepdims=True), 1)),
        np.log(n_words),
        np.log1p(mean_per_word(pc.utf8_length(vocabulary))),
        mean_per_word(pc.match_substring_regex(vocabulary, SHORT_WORD)),
        mean_per_word(pc.match_substring_regex(vocabulary, r"^[^\pL\pN]+$")),
        count_repeated_ngram_words(words, 4) / n_words,
        np.sqrt(np.minimum(pc.count_substring(texts, "\n").to_numpy() / n_words, 1)),
    ]
    return matrix_to_list_array(np.column_stack(columns).astype(np.float32))
