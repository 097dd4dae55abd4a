"""Toxicity scoring with weak supervision.

Lexicon and regex voters (labelling functions) vote on every document. A generative label model uses the vote pattern
counts to estimate each voter's accuracy and the dependencies between voters. Its posterior labels are used to train a
linear classifier on word and signal count features, and that classifier produces the scores.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm.frames import (
    arrow_batch_udf,
    bounded_sample,
    aggregate_labels,
    text_or_empty,
)
from tastemill.llm.label_model import NO_PARENT, LabelModel, fit_label_model
from tastemill.llm.lexicon_mining import mine_terms
from tastemill.llm.linear import LinearModel, fit_logistic, logistic, sparse_examples
from tastemill.llm.toxicity_voters import (
    Voter,
    apply_voters,
    count_hits,
    distinct_signals,
    standard_voters,
)
from tastemill.llm.words import Words, group_into_lists, tokenize_words, to_struct_array
from tastemill.runtime import materialize, small_frame

THRESHOLD = 0.7
MAX_LABELLED = 10_000
MAX_EXAMPLES = 20_000
# The label model takes one count per vote pattern, so this limits the data collected to the driver.
MAX_VOTERS = 18
WORD_BUCKETS = 1 << 16
L2_PENALTY = 0.3
# Hit density is measured per this many words. The same number is added to each text's word count for smoothing.
DENSITY_WORDS = 100
FEATURES_PER_SIGNAL = 3


class ToxicityModel(NamedTuple):
    voters: list[Voter]
    label_model: LabelModel
    classifier: LinearModel

    def score(self, spark: SparkSession, text_column: str = "text") -> Column:
        """Return the probability that each text is toxic, based on the full text. Nulls are scored as empty strings."""
        broadcast_params = spark.sparkContext.broadcast(
            (self.classifier.weights, self.classifier.intercept)
        )
        signals = distinct_signals(self.voters)

        def score_batch(texts: pa.Array) -> pa.Array:
            (weights, intercept), words = broadcast_params.value, tokenize_words(texts)
            text_indices, feature_indices, values = _extract_features(
                count_hits(signals, texts, words), words
            )
            return pa.array(
                logistic(
                    intercept
                    + np.bincount(
                        text_indices, values * weights[feature_indices], len(texts)
                    )
                ).round(6)
            )

        return arrow_batch_udf(spark, score_batch, "double")(text_or_empty(text_column))

    def voter_report(self, spark: SparkSession) -> DataFrame:
        """Return each ``voter`` with its estimated ``accuracy``, the voter it ``depends_on`` and their ``correlation``."""
        model, rows = self.label_model, []
        for i, (voter, parent) in enumerate(
            zip(self.voters, model.parents, strict=True)
        ):
            dependency = (
                (None, None)
                if parent == NO_PARENT
                else (self.voters[parent].name, model.correlations[i, parent])
            )
            rows.append((voter.name, model.accuracies[i], *dependency))
        return small_frame(
            spark,
            rows,
            "voter string, accuracy double, depends_on string, correlation double",
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] | None = None,
    max_labelled: int = MAX_LABELLED,
    most_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit the label model on votes for all ``docs``, then the classifier on at most ``most_examples`` distinct texts.

    ``labels`` are optional. At most ``max_labelled`` are used to anchor the label model and, unless custom ``voters``
    are passed, to learn a lexicon for the standard voters. Null labels and null ids are ignored, and multiple labels
    for an id are averaged. If nothing appears toxic, as with empty input, the model gives every text the same low score.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    if labels is None:
        texts = texts.withColumn("target", F.lit(None).cast("double"))
        learned_terms = []
    else:
        matched_labels = aggregate_labels(labels, id_column, label_column).join(
            texts.select("id").distinct(), "id", "left_semi"
        )
        sampled_labels = materialize(bounded_sample(matched_labels, "id", max_labelled))
        texts = texts.join(F.broadcast(sampled_labels), "id", "left")
        learned_terms = (
            mine_terms(texts.filter("target IS NOT NULL")) if voters is None else []
        )
    voters = standard_voters(learned_terms) if voters is None else list(voters)
    if not 0 < len(voters) <= MAX_VOTERS:
        raise ValueError(f"there must be from 1 to {MAX_VOTERS} voters")

    digest = F.xxhash64("text").alias("digest")
    vote_masks = materialize(
        texts.select(
            digest,
            F.round("target").alias("known"),
            _vote_bitmask(docs.sparkSession, voters),
        )
    )
    label_model = _fit_label_model_from_bitmasks(vote_masks, voters)
    sampled_digests = materialize(
        bounded_sample(vote_masks.select("digest").distinct(), "digest", most_examples)
    )
    training_texts = (
        texts.select(digest, "text")
        .join(F.broadcast(sampled_digests), "digest", "left_semi")
        .select("text")
        .distinct()
    )
    return ToxicityModel(
        voters, label_model, _fit_classifier(training_texts, voters, label_model)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, its text's toxicity ``score``, and ``predicted``, which is 1 if ``score >= threshold``.

    Null texts are scored as empty strings. Null ids and duplicate rows are preserved.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    scored = docs.select(
        id_column, model.score(docs.sparkSession, text_column).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns. No shuffle is required."""
    return docs.filter(model.score(docs.sparkSession, text_column) < threshold)


def _vote_bitmask(spark: SparkSession, voters: list[Voter]) -> Column:
    """Encode the votes on the ``text`` column as a bitmask with one bit per voter."""

    def compute_bitmasks(texts: pa.Array) -> pa.Array:
        words = tokenize_words(texts)
        votes = apply_voters(
            voters, count_hits(distinct_signals(voters), texts, words), words.counts()
        )
        return pa.array(votes @ (1 << np.arange(len(voters))))

    return arrow_batch_udf(spark, compute_bitmasks, "bigint")("text").alias("ballot")


def _fit_label_model_from_bitmasks(
    vote_masks: DataFrame, voters: list[Voter]
) -> LabelModel:
    pattern_counts = vote_masks.groupBy("ballot", "known").count().toArrow()
    pattern_counts = pattern_counts.sort_by(
        [("ballot", "ascending"), ("known", "ascending")]
    )
    bitmasks, known_labels, counts = (
        column.to_numpy() for column in pattern_counts.columns
    )
    votes = (bitmasks[:, None] >> np.arange(len(voters)) & 1).astype(bool)
    return fit_label_model(
        votes, counts, known_labels, np.array([voter.says for voter in voters])
    )


def _fit_classifier(
    texts: DataFrame, voters: list[Voter], label_model: LabelModel
) -> LinearModel:
    signals = distinct_signals(voters)
    n_features = WORD_BUCKETS + FEATURES_PER_SIGNAL * len(signals)

    def build_examples(batch: pa.Array) -> pa.Array:
        words = tokenize_words(batch)
        hits = count_hits(signals, batch, words)
        text_indices, feature_indices, values = _extract_features(hits, words)
        order = np.argsort(text_indices, kind="stable")
        return to_struct_array(
            indices=group_into_lists(
                feature_indices[order].astype(np.int32), text_indices[order], len(batch)
            ),
            values=group_into_lists(values[order], text_indices[order], len(batch)),
            target=label_model.posterior(
                apply_voters(voters, hits, words.counts())
            ).round(4),
        )

    example_udf = arrow_batch_udf(
        texts.sparkSession,
        build_examples,
        "indices array<int>, `values` array<double>, target double",
    )
    examples = texts.select(example_udf("text").alias("example")).select("example.*")
    return fit_logistic(
        sparse_examples(examples, n_features), n_features, L2_PENALTY, standardise=False
    )


def _extract_features(
    hits: np.ndarray, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (text index, feature index, value) arrays: L2-normalised hashed words, then signal features."""
    buckets = (words.hashes() % np.uint64(WORD_BUCKETS)).astype(np.int64)
    sorted_keys = np.sort(words.owners() * WORD_BUCKETS + buckets)
    word_rows, word_cols = np.divmod(
        sorted_keys[np.diff(sorted_keys, prepend=-1) > 0], WORD_BUCKETS
    )
    word_values = np.bincount(word_rows)[word_rows] ** -0.5

    density = hits * DENSITY_WORDS / (words.counts() + DENSITY_WORDS)[:, None]
    signal_features = np.hstack([hits > 0, hits > 1, np.tanh(density)])
    signal_rows, signal_cols = np.nonzero(signal_features)
    return (
        np.concatenate([word_rows, signal_rows]),
        np.concatenate([word_cols, WORD_BUCKETS + signal_cols]),
        np.concatenate([word_values, signal_features[signal_rows, signal_cols]]),
    )
