"""Extract the main text of web pages as the maximum-scoring token subsequence (Pasternack and Roth, 2009).

A logistic model trained on labelled pages predicts the probability that each token is content (see
:mod:`.html_features`). A word scores that probability, and a tag is penalised in proportion to its complement. A linear
scan finds the contiguous region with the highest total score. The result is that region's text blocks, excluding
those whose name features mark them as boilerplate, such as adverts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.frames import (
    arrow_batch_udf,
    bounded_sample,
    map_batches,
    text_or_empty,
)
from tastemill.llm.html_features import (
    PRIOR_WEIGHTS,
    TEXT_TAGS,
    Features,
    Layout,
    prior_scale,
)
from tastemill.llm.html_tokens import Page, Token, parse_page
from tastemill.llm.linear import fit_binomial_logistic
from tastemill.runtime import materialize

MAX_LABELLED_PAGES = 5000
# Penalty for a tag that is never content, measured in words with content probability 1. Tags used in running text
# cost less because they are as common in boilerplate as in articles and rarely separate the two.
TAG_COST, TEXT_TAG_COST = 6.5, 1.0
# Exclude a block in the region if its name features lower the log-odds of all its words by more than this.
BOILERPLATE_NAME_THRESHOLD = 3.0


class TokenWeights(NamedTuple):
    """Per-feature contributions to the log-odds that a token is content."""

    weights: Mapping[str, float] = PRIOR_WEIGHTS

    @classmethod
    def from_tallies(
        cls, examples: Iterable[tuple[Features, int, int]]
    ) -> TokenWeights:
        """Fit weights from aggregated ``(features, content token count, total token count)`` examples."""
        examples = sorted(examples)
        vocab = {
            name: idx
            for idx, name in enumerate(
                sorted({name for names, _, _ in examples for name in names})
            )
        }
        indices = np.array(
            [
                (row, vocab[name])
                for row, (names, _, _) in enumerate(examples)
                for name in names
            ],
            int,
        )
        counts = np.array([row_counts for _, *row_counts in examples], float)
        priors = np.array(
            [(PRIOR_WEIGHTS.get(name, 0), prior_scale(name)) for name in vocab]
        )
        coefficients = (
            fit_binomial_logistic(*indices.T, *counts.T, *priors.T).round(6).tolist()
            if examples
            else []
        )
        return cls(PRIOR_WEIGHTS | dict(zip(vocab, coefficients, strict=True)))

    def scores(self, page: Page) -> Iterator[tuple[float, float]]:
        """Yield each token's score and the log-odds contribution of its name features."""
        logit_cache: dict[Features, float] = {}
        for token, feature_groups in zip(
            page.tokens, Layout(page).features(), strict=True
        ):
            for features in feature_groups:
                if features not in logit_cache:
                    logit_cache[features] = sum(
                        self.weights.get(name, 0.0) for name in features
                    )
            name_logit = logit_cache[feature_groups[0]]
            probability = 1 / (
                1
                + math.exp(
                    -max(-30.0, min(name_logit + logit_cache[feature_groups[1]], 30.0))
                )
            )
            cost = TEXT_TAG_COST if token.kind in TEXT_TAGS else TAG_COST
            yield (
                token.n_words * probability if token.text else cost * (probability - 1)
            ), name_logit

    def main_text(self, html: str) -> str:
        """Return the non-boilerplate blocks with a word in the best region, one per line, with whitespace collapsed."""
        page = parse_page(html)
        token_scores = list(self.scores(page))
        region = best_region(score for score, _ in token_scores)
        in_region = zip(page.tokens[region], token_scores[region], strict=True)
        blocks = {
            token.block
            for token, (_, name_logit) in in_region
            if token.n_words and name_logit > -BOILERPLATE_NAME_THRESHOLD
        }
        return "\n".join(
            text for block, text in _iter_text_blocks(page.tokens) if block in blocks
        )


def fit_token_weights(
    pages: DataFrame,
    label_column: str | None = None,
    most_pages: int = MAX_LABELLED_PAGES,
    html_column: str = "html",
) -> TokenWeights:
    """Fit token weights on at most ``most_pages`` distinct labelled pages.

    ``label_column`` holds the main text, one block per line. If it is omitted, pages with most of their text in one
    ``<article>`` element are labelled from that element, and the tag is excluded from the features. Each page is also
    used with its section and name features masked, so the model generalises to pages without them. Returns the prior
    weights if there are no labelled pages.
    """
    label = F.col(label_column) if label_column else F.lit(None).cast("string")
    labelled_df = pages.select(
        text_or_empty(html_column).alias("html"), label.alias("label")
    )
    labelled_df = labelled_df.filter(
        "label IS NOT NULL"
        if label_column
        else F.col("html").rlike(r"(?i)<article[\s>]")
    )
    labelled_df = labelled_df.withColumn("digest", F.xxhash64("html", "label"))
    digests_df = materialize(
        bounded_sample(
            materialize(labelled_df.select("digest").distinct()), "digest", most_pages
        )
    )
    sample_df = (
        labelled_df.join(F.broadcast(digests_df), "digest", "left_semi")
        .drop("digest")
        .distinct()
    )
    counts_df = map_batches(
        sample_df,
        _count_page_examples,
        "features array<string>, content boolean, n bigint",
    ).groupBy("features")
    return TokenWeights.from_tallies(
        counts_df.agg(F.expr("sum(IF(content, n, 0))"), F.sum("n")).collect()
    )


def extract_main_text(
    pages: DataFrame,
    weights: TokenWeights,
    html_column: str = "html",
    text_column: str = "text",
) -> DataFrame:
    """Add or replace ``text_column`` with each page's main text, without a shuffle. Other columns are passed through.

    Null HTML and boilerplate-only pages (menus, adverts, etc.) produce an empty string. Malformed or truncated markup
    is parsed on a best-effort basis. Ties go to the first region. Pages are never truncated, duplicate rows are
    preserved, and empty input returns no rows.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(weights.main_text, html_batch.to_pylist()), pa.string())

    extract_udf = arrow_batch_udf(pages.sparkSession, extract_batch, "string")
    return pages.withColumn(text_column, extract_udf(text_or_empty(html_column)))


def best_region(scores: Iterable[float]) -> slice:
    """Find the first maximum-sum subarray using Kadane's algorithm. The slice is empty if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, end)
            best_sum = running_sum
        elif running_sum <= 0:
            start, running_sum = end, 0.0
    return best_slice


def _iter_text_blocks(tokens: Iterable[Token]) -> Iterator[tuple[int, str]]:
    for block, block_tokens in groupby(tokens, attrgetter("block")):
        if words := "".join([token.text for token in block_tokens]).split():
            yield block, " ".join(words)


def _label_page(html: str, label: str | None) -> tuple[Layout, set[int]]:
    """Return the page layout to train on and the ids of its content blocks."""
    layout = Layout(page := parse_page(html))
    if label is not None:
        lines = {" ".join(line.split()) for line in label.split("\n")}
        return layout, {
            block for block, text in _iter_text_blocks(page.tokens) if text in lines
        }
    article_indices = (
        idx for idx, element in enumerate(page.elements) if element.tag == "article"
    )
    article_idx = next(
        (idx for idx in article_indices if 2 * layout.masses[idx] > layout.masses[0]),
        None,
    )
    if article_idx is None:
        return layout, set()
    # Exclude elements in the article whose names flag them as boilerplate, unless the article itself is also flagged.
    inside = layout.inside(article_idx)
    same_flag = [flag == layout.suspect[article_idx] for flag in layout.suspect]
    elements = [
        element._replace(tag="div") if element.tag == "article" else element
        for element in page.elements
    ]
    tokens = [
        token._replace(kind="<div>") if token.kind == "<article>" else token
        for token in page.tokens
    ]
    blocks = {
        token.block
        for token in tokens
        if token.n_words and inside[token.element] and same_flag[token.element]
    }
    return Layout(Page(page.title, elements, tokens)), blocks


def _training_examples(
    layout: Layout, content_blocks: set[int]
) -> Iterator[tuple[Features, bool]]:
    """Yield ``(features, is_content)`` training examples for a page's words and tags.

    Words in content blocks are labelled as content, as are the tags between them. All tags of the element enclosing
    the content are also labelled as content if its remaining text is all flagged as boilerplate by name.
    """
    tokens = layout.page.tokens
    if positions := [
        idx
        for idx, token in enumerate(tokens)
        if token.n_words and token.block in content_blocks
    ]:
        inside = layout.inside(
            layout.common_ancestor(
                tokens[positions[0]].element, tokens[positions[-1]].element
            )
        )
        surrounding = (
            token.element
            for token in tokens[: positions[0]] + tokens[positions[-1] + 1 :]
            if token.n_words
        )
        is_content_only = all(
            layout.suspect[element] or not inside[element] for element in surrounding
        )
        for masked in (False, True):
            for idx, (token, (names, structure)) in enumerate(
                zip(tokens, layout.features(masked), strict=True)
            ):
                if token.n_words:
                    yield names + structure, token.block in content_blocks
                elif not token.text:
                    yield names + structure, positions[0] < idx < positions[
                        -1
                    ] or is_content_only and inside[token.element]


def _count_page_examples(batch: pa.RecordBatch) -> pa.RecordBatch:
    counts = Counter(
        example
        for row in batch.to_pylist()
        for example in _training_examples(*_label_page(**row))
    )
    schema = pa.schema(
        {"features": pa.list_(pa.string()), "content": pa.bool_(), "n": pa.int64()}
    )
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, (*key, n))) for key, n in counts.items()], schema
    )
