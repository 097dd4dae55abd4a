"""Learning a lexicon of words and stems from labelled texts, for languages and slang that no seed list covers."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.frames import map_batches
from tastemill.llm.words import tokenize_words
from tastemill.runtime import materialize

SHORTEST_STEM, LONGEST_STEM = 3, 10
MIN_RATE_RATIO = 6.0
MIN_DOCUMENT_FREQUENCY = 2
Z_SCORE = 3.0


def mine_terms(labelled: DataFrame) -> list[str]:
    """The words, and stems ending in ``*``, that are surely several times as frequent where ``target`` is above 0.5.

    A word counts once for each pair of neighbours that it has, so copies and shared passages add nothing. The surest
    terms come first, and a stem is taken only if it still passes without the terms already taken. Every term that
    passes is kept, so the caller bounds the result by bounding the ``labelled`` rows.
    """
    texts = labelled.select(
        "text",
        (F.col("target") > 0.5).alias("marked"),
        F.xxhash64("text").alias("holder"),
    )
    uses = map_batches(
        texts,
        _extract_word_contexts,
        "word string, neighbours bigint, marked boolean, holder bigint",
    )
    distinct = uses.groupBy("word", "neighbours", "marked").agg(
        F.expr("count(*) AS n"), F.expr("min(holder) holder")
    )
    # Each text sets one of 64 bits, which gives a lower bound on the number of texts that adds up over words.
    words = distinct.groupBy("word").agg(
        F.expr("count_if(marked) AS n_marked"),
        F.expr("sum(IF(marked, n, 0)) AS n_with_copies"),
        F.expr("count_if(NOT marked) AS n_other"),
        F.expr("bit_or(IF(marked, shiftleft(1L, int(holder & 63)), 0L)) AS holders"),
    )
    lengths = (
        f"filter(sequence({SHORTEST_STEM}, {LONGEST_STEM}), n -> n <= length(word))"
    )
    # The stem of no letters counts all words.
    spelled = f"concat(array('*', word), transform({lengths}, n -> concat(left(word, n), '*')))"
    sums = [
        F.sum(name).alias(name) for name in ("n_marked", "n_with_copies", "n_other")
    ]
    terms = words.withColumn("term", F.explode(F.expr(spelled))).groupBy("term")
    terms = terms.agg(*sums, F.bit_count(F.bit_or("holders")).alias("n_texts"))
    terms = materialize(terms.filter(F.col("n_texts") >= MIN_DOCUMENT_FREQUENCY))

    everything = terms.filter("term = '*' AND n_other > 0").first()
    if everything is None:
        return []
    odds = MIN_RATE_RATIO * everything.n_marked / everything.n_other
    least_share = odds / (1 + odds)
    # Edited copies give their words a few new neighbours among many old ones, which this discounts.
    evidence = terms.select(
        "term", F.expr("n_marked * n_marked / n_with_copies AS n_marked"), "n_other"
    )
    sure = evidence.withColumn(
        "share", _wilson_lower_bound(F.col("n_marked"), F.col("n_other"))
    )
    best = sure.filter(F.col("share") >= least_share).orderBy(
        F.desc("share"), F.col("term").endswith("*"), F.desc(F.length("term")), "term"
    )
    return _prune_redundant_terms(best.drop("share").collect(), least_share)


def _wilson_lower_bound(n_marked, n_other):
    """The lower end of the Wilson interval of the marked share, for numbers and for columns alike."""
    n, z = n_marked + n_other, Z_SCORE
    return (n_marked + z * z / 2 - z * (n_marked * n_other / n + z * z / 4) ** 0.5) / (
        n + z * z
    )


def _prune_redundant_terms(
    candidates: list[tuple[str, float, int]], least_share: float
) -> list[str]:
    taken: dict[str, tuple[float, int]] = {}
    under_stem = defaultdict(list)
    for term, n_marked, n_other in candidates:
        stems = [
            f"{term[:length]}*" for length in range(min(len(term), LONGEST_STEM) + 1)
        ]
        if any(stem in taken for stem in stems):
            continue
        inner = [other for other in under_stem.get(term, ()) if other in taken]
        new_marked = n_marked - sum(taken[other][0] for other in inner)
        new_other = n_other - sum(taken[other][1] for other in inner)
        if new_marked > 0 and _wilson_lower_bound(new_marked, new_other) >= least_share:
            for other in inner:
                del taken[other]
            taken[term] = n_marked, n_other
            for stem in stems:
                under_stem[stem].append(term)
    return list(taken)


def _extract_word_contexts(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = tokenize_words(batch["text"])
    owners, hashes = words.owners(), words.hashes()
    neighbours = np.zeros_like(hashes)
    together = owners[1:] == owners[:-1]
    neighbours[1:] += hashes[:-1] * together * np.uint64(3)
    neighbours[:-1] += hashes[1:] * together
    columns = [words.values.cast(pa.string()), pa.array(neighbours.view(np.int64))]
    columns += [batch["marked"].take(owners), batch["holder"].take(owners)]
    return pa.record_batch(columns, ["word", "neighbours", "marked", "holder"])
