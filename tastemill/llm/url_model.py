"""URL classifier based on the likelihood ratio of two character-level, variable-order Markov models.

One model is trained on accepted URLs and one on rejected URLs. Witten-Bell smoothing interpolates each character's
probability over all context lengths, from the empty context to the longest one seen often enough in that class.
N-gram counts cover the full training set and stay in DataFrames regardless of size.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm.frames import ascii_lower
from tastemill.operators.skew import isolated_lookup, lookup
from tastemill.runtime import materialize, store
from tastemill.sources.files import HadoopFileSystem

CLASSES = ("accepted", "rejected")
# Sentinel characters that pad each URL, so that its start and end are modelled too.
START, END = "\x02", "\x03"

# Number of most frequent n-grams whose ratios are broadcast (about 3 MB). The rest use a regular join.
FREQUENT_GRAMS = 20_000
# Bin width for the histogram of held-out log ratios used in calibration. Their range is a few dozen units at most.
RATIO_STEP = 0.001

_HOST_AND_PATH = "://([^/?#]*+)([^?#]*+)"


class MarkovSettings(NamedTuple):
    """Hyperparameters of the Markov models.

    A context has up to ``longest_context`` characters and is used once it occurs ``least_seen`` times in a class.
    Each distinct character following a context gives ``escape_weight`` pseudo-counts to the next shorter context.
    Values above the standard 1 keep IDs and other random URL segments from dominating the ratio. One in
    ``calibration_folds`` hosts is held out from a preliminary pair of models to calibrate the ratio.
    """

    longest_context: int = 4
    least_seen: int = 2
    escape_weight: int = 16
    calibration_folds: int = 5


@dataclass(frozen=True)
class MarkovPair:
    """Both Markov models. ``grams`` holds n-gram (context plus next character) counts, with one column per class."""

    settings: MarkovSettings
    grams: DataFrame
    alphabet_size: int

    @classmethod
    def from_counts(cls, longest: DataFrame, settings: MarkovSettings) -> MarkovPair:
        """Build the models from highest-order n-gram counts, deriving the lower orders from their suffixes."""
        suffixes = longest.select(
            _explode_suffixes(settings).alias("order", "gram"), *CLASSES
        )
        suffix_counts = suffixes.groupBy("gram").agg(
            *(F.sum(label).alias(label) for label in CLASSES)
        )
        grams, metrics = store(
            suffix_counts, n_characters=F.expr("count_if(length(gram) = 1)")
        )
        return cls(settings, grams, metrics["n_characters"] + 1)

    def log_ratios(self, urls: DataFrame) -> DataFrame:
        """Add ``log_ratio``, the mean per-character log-likelihood ratio of rejected to accepted.

        ``urls`` must be a materialized ``(key, url)`` DataFrame.
        """
        url_ngrams = urls.select("key", _explode_ngrams(self.settings))
        ratios = materialize(self._gram_ratios(url_ngrams.groupBy("gram").count()))
        # Broadcast the most frequent n-grams, which keeps the hot keys and most of each URL's rows out of the shuffle.
        frequent = F.broadcast(
            ratios.orderBy(F.desc("count"), "gram").limit(FREQUENT_GRAMS).drop("count")
        )
        rare = isolated_lookup(
            url_ngrams.join(frequent, "gram", "left_anti"), ratios.drop("count"), "gram"
        )
        scored_ngrams = url_ngrams.join(frequent, "gram").unionByName(rare)
        return urls.join(
            scored_ngrams.groupBy("key").agg(
                F.round(F.avg("ratio"), 9).alias("log_ratio")
            ),
            "key",
        )

    def _gram_ratios(self, asked: DataFrame) -> DataFrame:
        """Add ``ratio``, the log-likelihood ratio of the last character, to each distinct highest-order n-gram."""
        context = F.expr("left(suffix, length(suffix) - 1) AS context")
        counts = self.grams.withColumnRenamed("gram", "suffix")
        context_stats = counts.groupBy(context).agg(
            *(F.expr(f"sum({label}) AS {label}_total") for label in CLASSES),
            *(F.expr(f"count_if({label} > 0) AS {label}_kinds") for label in CLASSES),
        )
        suffixes = asked.select(
            "*", _explode_suffixes(self.settings).alias("order", "suffix")
        ).select("*", context)
        suffixes = lookup(
            isolated_lookup(suffixes, context_stats, "context", "left"),
            counts,
            "suffix",
            "left",
        )
        stats = F.struct(
            "order",
            *(
                f"{label}{stat}"
                for label in CLASSES
                for stat in ("", "_total", "_kinds")
            ),
        )
        chains = suffixes.groupBy("gram", "count").agg(
            F.sort_array(F.collect_list(stats)).alias("steps")
        )

        def prob_sql(label: str) -> str:
            escape = f"{self.settings.escape_weight} * s.{label}_kinds"
            interpolated = f"(coalesce(s.{label}, 0) + {escape} * p) / (s.{label}_total + {escape})"
            step = (
                f"IF(s.{label}_total >= {self.settings.least_seen}, {interpolated}, p)"
            )
            return f"aggregate(steps, 1D / {self.alphabet_size}, (p, s) -> {step})"

        return chains.selectExpr(
            "gram",
            "count",
            f"ln({prob_sql('rejected')} / {prob_sql('accepted')}) AS ratio",
        )


@dataclass(frozen=True)
class UrlModel:
    """Calibrated URL classifier. The log odds of rejection are ``slope * log_ratio + intercept``."""

    pair: MarkovPair
    slope: float
    intercept: float

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``log_ratio`` and a calibrated ``score`` in [0, 1] to a materialized ``(key, url)`` DataFrame."""
        log_odds = F.col("log_ratio") * self.slope + self.intercept
        return self.pair.log_ratios(urls).withColumn(
            "score", 1 / (1 + F.exp(-log_odds))
        )

    def write(self, folder: str) -> None:
        """Save the model to a new folder for use on later crawls. The metadata file is written last."""
        self.pair.grams.write.parquet(f"{folder}/grams")
        metadata = {
            "settings": self.pair.settings._asdict(),
            "alphabet_size": self.pair.alphabet_size,
            "calibration": {"slope": self.slope, "intercept": self.intercept},
        }
        HadoopFileSystem(self.pair.grams.sparkSession, folder).publish_line(
            f"{folder}/model.json", json.dumps(metadata)
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> UrlModel:
        metadata = json.loads(
            HadoopFileSystem(spark, folder).first_line(f"{folder}/model.json")
        )
        settings = MarkovSettings(**metadata["settings"])
        grams = spark.read.parquet(f"{folder}/grams")
        return cls(
            MarkovPair(settings, grams, metadata["alphabet_size"]),
            **metadata["calibration"],
        )


def host_and_path(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path`` after the first ``://``. Both are empty without one."""
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return {"host": ascii_lower(host), "path": path}


def store_with_surrogate_key(urls: DataFrame) -> DataFrame:
    """Materialize the rows with a compact surrogate ``key``, which replaces the full URL when n-grams are shuffled."""
    return materialize(urls.withColumn("key", F.monotonically_increasing_id()))


def fit_url_model(
    examples: DataFrame, settings: MarkovSettings = MarkovSettings()
) -> UrlModel:
    """Fit the model on all distinct ``(url, rejected)`` examples, dropping rows with nulls.

    Calibration holds out entire hosts, because the models memorize training hosts and would otherwise be overconfident
    on unseen ones. If either side of that split lacks a class, individual URLs are held out instead. If that split
    also fails, every URL scores 0.5.
    """
    labelled = examples.select(
        F.make_valid_utf8("url").alias("url"), F.col("rejected").cast("boolean")
    ).dropna()
    urls = store_with_surrogate_key(labelled.distinct())
    held_out = _calibration_fold(urls, settings.calibration_folds)
    urls = urls.withColumn("held_out", F.lit(False) if held_out is None else held_out)
    grouped = urls.select(_explode_ngrams(settings), "held_out", "rejected").groupBy(
        "gram", "held_out"
    )
    counts = materialize(
        grouped.agg(
            F.expr("count_if(NOT rejected) accepted"),
            F.expr("count_if(rejected) rejected"),
        )
    )
    pair = MarkovPair.from_counts(counts, settings)
    if held_out is None:
        return UrlModel(pair, 0.0, 0.0)
    held_out_ratios = MarkovPair.from_counts(
        counts.filter("NOT held_out"), settings
    ).log_ratios(urls.filter("held_out"))
    histogram = held_out_ratios.groupBy(
        F.rint(F.col("log_ratio") / RATIO_STEP) * RATIO_STEP, "rejected"
    ).count()
    return UrlModel(
        pair, *platt_scaling(*np.array(sorted(histogram.collect()), float).T)
    )


def platt_scaling(
    values: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a sigmoid's slope and intercept by maximum likelihood, using smoothed targets (Platt, 1999)."""
    n_positive = counts @ labels
    n_negative = counts @ (1 - labels)
    targets = np.where(
        labels > 0, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    features = np.column_stack([values, np.ones_like(values)])
    params = np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        log_odds = features @ candidate
        return counts @ (np.logaddexp(0, log_odds) - targets * log_odds)

    while True:
        predicted = np.exp(-np.logaddexp(0, -(features @ params)))
        hessian = features.T * (
            counts * predicted * (1 - predicted)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (counts * (targets - predicted)))
        while np.abs(step).max() > 1e-9 and loss(params + step) >= loss(params):
            step /= 2
        if np.abs(step).max() <= 1e-9:
            return float(params[0]), float(params[1])
        params += step


def _calibration_fold(urls: DataFrame, n_folds: int) -> Column | None:
    """Return a holdout predicate with both classes on each side: by host if possible, else by URL, else None."""
    folds = [
        F.crc32(split_key) % n_folds == 0
        for split_key in (host_and_path(F.col("url"))["host"], F.col("url"))
    ]
    observed = urls.select("rejected", *folds).distinct().collect()
    return next(
        (
            fold
            for i, fold in enumerate(folds, 1)
            if len({(row[0], row[i]) for row in observed}) == 4
        ),
        None,
    )


def _explode_ngrams(settings: MarkovSettings) -> Column:
    """Explode the padded ``url`` into n-grams, one ending at each character and one at the end sentinel."""
    padded = F.concat(F.lit(START * settings.longest_context), "url", F.lit(END))
    ngram_pattern = f"(?s)(?=(.{{{settings.longest_context + 1}}}))."
    return F.explode(F.regexp_extract_all(padded, F.lit(ngram_pattern))).alias("gram")


def _explode_suffixes(settings: MarkovSettings) -> Column:
    return F.posexplode(
        F.array(
            *(
                F.right("gram", F.lit(n + 1))
                for n in range(settings.longest_context + 1)
            )
        )
    )
