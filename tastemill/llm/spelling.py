"""Group spelling variants using a permuterm index.

A word ``XcY`` is given a terminator and rotated to ``Y$Xc``. Every word that differs from it only in ``c`` has a
rotation with the same prefix ``Y$X``, and for the word without ``c`` that prefix is a full rotation. After sorting the
rotations, words that differ by one edit at a given position form a contiguous *range*, whose size is bounded by the
alphabet size. A single scan finds each word's neighbour count and most frequent neighbour without enumerating
the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.llm.components import component_roots
from tastemill.llm.frames import ascii_lower, map_batch_streams, text_or_empty
from tastemill.operators.ranking import number_rows
from tastemill.operators.skew import lookup
from tastemill.runtime import materialize, compute_task_count

# ASCII letters and the upper quarter of Latin-1.
LETTERS = r"[A-Za-z\u00C0-\u00FF]"
MIN_WORD_LENGTH = 5
MIN_WORD_COUNT = 3
DOMINANCE_RATIO = 2

# This byte never occurs in valid UTF-8.
TERMINATOR = b"\xff"
# Longer prefixes are sorted by a 128-bit digest, so the total size of a word's rotations is not quadratic in its length.
LONGEST_SPELLED = 48
ROTATIONS_PER_TASK = 500_000

_ROTATION_SCHEMA = "prefix binary, rank bigint, doubled boolean"


def word_occurrences(
    docs: DataFrame,
    letters: str = LETTERS,
    least_length: int = MIN_WORD_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id and ``word`` for each maximal run of at least ``least_length`` ``letters``, with A-Z lowercased.

    Texts are never truncated. Null and empty texts produce no rows, and duplicate rows are not removed.
    """
    matches = F.regexp_extract_all(
        text_or_empty(text_column), F.lit(f"{letters}{{{least_length},}}+"), 0
    )
    occurrences = docs.select(
        F.col(id_column).alias("id"), F.explode(matches).alias("run")
    )
    return occurrences.select(
        F.col("id").alias(id_column), ascii_lower(F.col("run")).alias("word")
    )


def count_words(
    occurrences: DataFrame,
    least_length: int = MIN_WORD_LENGTH,
    least_count: int = MIN_WORD_COUNT,
) -> DataFrame:
    """Return ``(word, n)`` for each distinct word that meets the minimum length and count. Nulls are excluded."""
    word_counts = occurrences.groupBy("word").agg(F.expr("count(*) AS n"))
    return word_counts.filter(f"length(word) >= {least_length} AND n >= {least_count}")


def group_variants(
    words: DataFrame, dominance_ratio: float = DOMINANCE_RATIO
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each row from :func:`count_words`.

    ``n_near`` counts the words at Levenshtein distance 1, measured in code points. The most frequent of them, with ties
    broken by code point order, is the word's preferred ``form`` if it is at least ``dominance_ratio`` times as frequent.
    Following ``form`` transitively gives the ``root``, which identifies the group. Word length is not limited.
    """
    if dominance_ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    ranked_words, stats = number_rows(
        materialize(words.select("word", "n")),
        [F.desc("n"), "word"],
        "rank",
        n_rotations=F.expr("coalesce(sum(2 * length(word) + 1), 0)"),
        longest=F.expr("coalesce(max(length(word)), 0)"),
    )
    n_tasks = compute_task_count(
        words.sparkSession,
        stats["n_rotations"],
        ROTATIONS_PER_TASK // 5,
        ROTATIONS_PER_TASK,
    )
    rotations = _literal_rotations(ranked_words.repartition(n_tasks, "rank"))
    if stats["longest"] > LONGEST_SPELLED:
        rotations = rotations.union(_hashed_rotations(ranked_words))
    neighbours = _scan_ranges(
        rotations.repartitionByRange(n_tasks, "prefix").sortWithinPartitions(
            "prefix", "rank"
        )
    )

    candidate_forms = lookup(
        neighbours,
        ranked_words.selectExpr("rank AS best", "word AS form", "n AS form_n"),
        "best",
    )
    form_columns = {
        name: F.when(F.col("form_n") >= dominance_ratio * F.col("n"), F.col(name))
        for name in ("best", "form", "form_n")
    }
    with_forms = materialize(
        ranked_words.join(candidate_forms, "rank", "left").withColumns(form_columns)
    )
    # A form has a smaller rank than its variants, so each chain ends at the minimum rank in its connected component.
    roots = component_roots(
        with_forms.filter("best IS NOT NULL").selectExpr("rank AS high", "best AS low")
    )
    root_words = lookup(
        roots.toDF("rank", "first"),
        ranked_words.selectExpr("rank AS first", "word AS root"),
        "first",
    )
    return with_forms.join(root_words, "rank", "left").selectExpr(
        "word",
        "form",
        "coalesce(root, word) AS root",
        "n",
        "coalesce(n_near, 0) AS n_near",
        "form_n",
    )


def _literal_rotations(ranked_words: DataFrame) -> DataFrame:
    """Emit two prefixes per rotation: the full rotation, to match insertions, and one without its last character.

    Deleting either of two identical adjacent characters gives the same word. The duplicate deletion and every full
    rotation are flagged as ``doubled``. Two flagged words in the same range are already counted in another range.
    """
    split_points = ranked_words.filter(
        f"length(word) <= {LONGEST_SPELLED + 1}"
    ).selectExpr("rank", "word", "explode(sequence(0, length(word))) AS cut")
    with_deletions = split_points.selectExpr("*", "explode(array(0, 1)) AS skip")
    tail_sql = "binary(substring(word, cut + 1))"
    head_sql = "binary(left(word, cut - skip))"
    return with_deletions.filter(
        f"skip <= cut AND length(word) - skip <= {LONGEST_SPELLED}"
    ).selectExpr(
        f"concat({tail_sql}, X'{TERMINATOR.hex()}', {head_sql}) AS prefix",
        "rank",
        "skip = 0 OR (cut > 1 AND substring(word, cut, 1) = substring(word, cut - 1, 1)) AS doubled",
    )


def _hashed_rotations(ranked_words: DataFrame) -> DataFrame:
    """Emit digests of the prefixes too long for :func:`_literal_rotations`, in time and space linear in word length."""
    max_literal_length = LONGEST_SPELLED

    def generate_rotations(word: str, rank: int) -> Iterator[tuple[bytes, int, bool]]:
        head_digests = _prefix_digests(word)
        tail_digests = _prefix_digests(word[::-1])[::-1]
        for skip in range(min(2, len(word) - max_literal_length)):
            for cut in range(skip, len(word) + 1):
                prefix = (
                    blake2b(
                        tail_digests[cut] + head_digests[cut - skip], digest_size=16
                    ).digest()
                    + 2 * TERMINATOR
                )
                yield prefix, rank, skip == 0 or (
                    cut > 1 and word[cut - 1] == word[cut - 2]
                )

    def generate_rotation_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for row in batch.to_pylist()
            for entry in generate_rotations(**row)
        )
        for chunk in batched(entries, 1 << 16):
            yield pa.record_batch(
                [pa.array(column) for column in zip(*chunk)],
                ["prefix", "rank", "doubled"],
            )

    return map_batch_streams(
        ranked_words.filter(f"length(word) > {max_literal_length}").select(
            "word", "rank"
        ),
        generate_rotation_batches,
        _ROTATION_SCHEMA,
    )


def _prefix_digests(word: str) -> list[bytes]:
    """Return a digest of every prefix of ``word``, from the empty string to the full word."""
    hasher = blake2b(digest_size=16)
    digests = [hasher.digest()]
    for character in word:
        hasher.update(character.encode())
        digests.append(hasher.digest())
    return digests


def _scan_ranges(rotations: DataFrame) -> DataFrame:
    """Return ``(rank, n_near, best)`` for each word with neighbours, where ``best`` is the minimum neighbour rank."""
    prefix_window = Window.partitionBy("prefix").orderBy("rank")
    full_window = prefix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shared_prefixes = rotations.withColumn(
        "size", F.count("*").over(full_window)
    ).filter("size > 1")
    first_rank, second_rank = (F.nth_value("rank", n).over(full_window) for n in (1, 2))
    already_counted = F.col("doubled") & (F.count_if("doubled").over(full_window) == 2)
    range_stats = shared_prefixes.select(
        "rank",
        (F.col("size") - 1 - already_counted.cast("int")).alias("n_near"),
        F.when(F.col("rank") == first_rank, second_rank)
        .otherwise(first_rank)
        .alias("best"),
    )
    return range_stats.groupBy("rank").agg(
        F.sum("n_near").alias("n_near"), F.min("best").alias("best")
    )
