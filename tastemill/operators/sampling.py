"""Exact-size samples, splits, folds and batches.

Random assignment needs no sort or shuffle. Each row's key is hashed, a few counting passes find the boundary
hashes that yield the requested sizes, and each row is assigned by comparing its hash with those boundaries.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Sequence
from datetime import date
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.columns import with_optimizer_barrier
from tastemill.functions.shuffling import shuffle_key
from tastemill.operators.ranking import number_rows
from tastemill.operators.skew import lookup
from tastemill.runtime import materialize

DIGITS_PER_PASS = 3
MAX_KEY_LENGTH = 64
SWAP_STEPS = 16


def chunk_sizes(n_rows: int, n_chunks: int) -> list[int]:
    """Return chunk sizes that differ by at most one, largest first."""
    size, remainder = divmod(n_rows, n_chunks)
    return [size + (i < remainder) for i in range(n_chunks)]


def split_evenly(
    rows: DataFrame, order_by: Sequence[str], n_chunks: int, name: str = "chunk"
) -> DataFrame:
    """Add ``row_no``, ordered by ``order_by``, and assign rows to contiguous, near-equal chunks. Both are 1-based."""
    numbered, metrics = number_rows(rows, order_by, "row_no")
    size, remainder = divmod(metrics["n_rows"], n_chunks)
    large_chunk_idx = f"(row_no - 1) div {size + 1}"
    small_chunk_idx = f"(row_no - 1 - {remainder}) div {max(size, 1)}"
    return numbered.withColumn(
        name, F.expr(f"int(greatest({large_chunk_idx}, {small_chunk_idx}) + 1)")
    )


def sample_exactly(
    rows: DataFrame, key: Sequence[str], size: int, seed: int | None = None
) -> DataFrame:
    """Return a uniform sample of ``size`` rows, or all rows if there are fewer. ``key`` must be unique."""
    return (
        split_by_hash(rows, shuffle_key(key, seed), lambda _: [size], "_part")
        .filter("_part = 1")
        .drop("_part")
    )


def holdout_split(
    rows: DataFrame,
    key: Sequence[str],
    test_share: float = 0.2,
    seed: int | None = None,
) -> DataFrame:
    """Add ``subset``: 'test' for a random ``test_share`` of the rows, rounded up, and 'train' for the rest."""
    if not 0 < test_share < 1:
        raise ValueError("test_share must lie between 0 and 1")
    test_fraction = Fraction(str(test_share))
    splits = split_by_hash(
        rows,
        shuffle_key(key, seed),
        lambda n_rows: [math.ceil(n_rows * test_fraction)],
        "subset",
    )
    return splits.withColumn("subset", F.expr("IF(subset = 1, 'test', 'train')"))


def assign_random_folds(
    rows: DataFrame, key: Sequence[str], n_folds: int = 5, seed: int | None = None
) -> DataFrame:
    """Add a random 1-based ``fold``. Fold sizes differ by at most one, largest first."""
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    return split_by_hash(
        rows,
        shuffle_key(key, seed),
        lambda n_rows: chunk_sizes(n_rows, n_folds)[:-1],
        "fold",
    )


def build_cumulative_snapshots(
    chunked: DataFrame, n_days: int, first_date: date
) -> DataFrame:
    """Build cumulative snapshots by repeating each row for every ``snapshot_date`` from its ``chunk``'s day onward."""
    exploded = chunked.withColumn(
        "_day", F.expr(f"explode(sequence(chunk - 1, {n_days - 1}))")
    )
    return exploded.withColumn(
        "snapshot_date", F.date_add(F.lit(first_date), "_day")
    ).drop("_day")


def assign_quota_batches(
    ratings: DataFrame, title_chunks: DataFrame, n_batches: int, seed: int = 0
) -> DataFrame:
    """Add the title's release ``chunk`` and a random daily ``batch`` to each rating.

    ``title_chunks`` maps titles to chunks. Batch i samples 1 / ``n_batches`` of all ratings from the unassigned ones
    whose chunk is at most i. Unfilled quota does not carry over, so some ratings keep a null batch.

    To avoid one pass per batch, only the counts per batch and chunk are sampled sequentially. A single random
    ordering within each chunk then determines which ratings go to each batch.
    """
    ratings = materialize(
        lookup(ratings, title_chunks.select("anime_id", "chunk"), "anime_id", "left")
    )
    chunk_counts = dict(ratings.groupBy("chunk").count().collect())
    quota = round(Fraction(sum(chunk_counts.values()), n_batches))
    allocations = _allocate_batch_counts(
        [chunk_counts.get(chunk, 0) for chunk in range(1, n_batches + 1)], quota, seed
    )
    # Ratings of unknown titles sort first, as chunk 0, and are not assigned to any batch.
    sizes, batches = zip((chunk_counts.get(None, 0), None), *allocations, strict=True)

    chunk_prefix = F.expr(
        f"lpad(hex(coalesce(chunk, 0)), {len(f'{n_batches:x}')}, '0')"
    )
    splits = split_by_hash(
        ratings,
        F.concat(chunk_prefix, shuffle_key(["rating_id"], seed)),
        lambda _: sizes[:-1],
        "part",
    )
    batch_literals = ", ".join(f"int({batch or 'NULL'})" for batch in batches)
    return splits.withColumn(
        "batch", F.expr(f"element_at(array({batch_literals}), part)")
    ).drop("part")


def with_permuted_position(
    rows: DataFrame, position: str, size: str, seed_expr: str, name: str
) -> DataFrame:
    """Add the index that ``position`` maps to in a random permutation of ``0 .. size - 1`` seeded by ``seed_expr``.

    Mapping positions 0, 1, 2, ... therefore samples without replacement, at a cost independent of ``size``.
    Uses a random rotation followed by the swap-or-not shuffle of Hoang, Morris and Rogaway (2012).
    """
    columns = rows.columns
    permuted = rows.selectExpr(
        *columns, f"({position} + pmod(xxhash64({seed_expr}), {size})) % {size} AS _at"
    )
    for step in range(SWAP_STEPS):
        partner = (
            f"pmod(shiftrightunsigned(xxhash64({seed_expr}, {step}), 1) - _at, {size})"
        )
        should_swap = f"xxhash64({seed_expr}, {step}, greatest(_at, {partner})) < 0"
        permuted = permuted.selectExpr(
            *columns, f"IF({should_swap}, {partner}, _at) AS _at"
        )
    return permuted.select(*columns, with_optimizer_barrier(F.col("_at")).alias(name))


def split_by_hash(
    rows: DataFrame,
    hex_key: Column,
    sizes_fn: Callable[[int], Sequence[int]],
    name: str,
) -> DataFrame:
    """Add a 1-based split number to each row, where each split is a contiguous range of ``hex_key``.

    ``sizes_fn`` takes the row count and returns the size of every split except the last.
    """
    keyed = rows.withColumn("_key", with_optimizer_barrier(hex_key))
    when_clauses = " ".join(
        f"WHEN _key <= '{bound}' THEN {split}"
        for split, bound in enumerate([*_find_boundary_keys(keyed, sizes_fn), "~"], 1)
    )
    return keyed.withColumn(name, F.expr(f"CASE {when_clauses} END")).drop("_key")


class _BoundarySearch(NamedTuple):
    """Radix selection state: the target is the ``rank``-th of the ``size`` keys that start with ``prefix``."""

    prefix: str
    rank: int
    size: int

    def narrowed(self, counts: dict[str, int]) -> _BoundarySearch:
        """Return the search narrowed to the longer prefix that contains the target, given key counts per prefix."""
        prefixes = sorted(prefix for prefix in counts if prefix.startswith(self.prefix))
        cumulative_counts = list(accumulate(counts[prefix] for prefix in prefixes))
        index = bisect_left(cumulative_counts, self.rank)
        size = counts[prefixes[index]]
        return _BoundarySearch(
            prefixes[index], self.rank - (cumulative_counts[index] - size), size
        )


def _find_boundary_keys(
    keyed: DataFrame, sizes_fn: Callable[[int], Sequence[int]]
) -> list[str]:
    """Find the last key of each split by radix selection. Each pass collects at most 4,096 counts per split.

    This takes two passes for up to 16 million rows, plus one for each additional factor of 4,096.
    """

    def count_prefixes(rows: DataFrame, prefix_len: int) -> dict[str, int]:
        return dict(rows.groupBy(F.substring("_key", 1, prefix_len)).count().collect())

    prefix_len = DIGITS_PER_PASS
    counts = count_prefixes(keyed, prefix_len)
    n_rows = sum(counts.values())
    ranks = [min(rank, n_rows) for rank in accumulate(sizes_fn(n_rows))]
    searches = {
        rank: _BoundarySearch("", rank, n_rows).narrowed(counts)
        for rank in ranks
        if rank > 0
    }
    while searches and prefix_len < MAX_KEY_LENGTH:
        prefixes = ", ".join(f"'{search.prefix}'" for search in searches.values())
        candidates = keyed.filter(f"substring(_key, 1, {prefix_len}) IN ({prefixes})")
        is_final_pass = all(
            search.size <= 16**DIGITS_PER_PASS for search in searches.values()
        )
        prefix_len = MAX_KEY_LENGTH if is_final_pass else prefix_len + DIGITS_PER_PASS
        counts = count_prefixes(candidates, prefix_len)
        searches = {rank: search.narrowed(counts) for rank, search in searches.items()}
    return [searches[rank].prefix if rank > 0 else "" for rank in ranks]


def _allocate_batch_counts(
    chunk_counts: Sequence[int], quota: int, seed: int
) -> list[tuple[int, int | None]]:
    """Return the nonzero ``(rating count, batch)`` allocations in chunk order. Unassigned ratings get batch None."""
    n_batches = len(chunk_counts)
    rng = np.random.default_rng(seed)
    remaining = np.array(chunk_counts, dtype=np.int64)
    allocated = np.zeros((n_batches, n_batches), dtype=np.int64)
    for batch in range(n_batches):
        eligible = remaining[: batch + 1]
        allocated[: batch + 1, batch] = _sample_multivariate_hypergeometric(
            rng, eligible, min(quota, int(eligible.sum()))
        )
        remaining -= allocated[:, batch]
    batches = [*range(1, n_batches + 1), None]
    per_chunk = np.column_stack([allocated, remaining]).tolist()
    return [
        (n, batch)
        for counts in per_chunk
        for n, batch in zip(counts, batches, strict=True)
        if n
    ]


def _sample_multivariate_hypergeometric(
    rng: np.random.Generator, colours: np.ndarray, n: int
) -> np.ndarray:
    """Sample per-category counts for ``n`` draws without replacement, given the category sizes in ``colours``.

    Exact for any population size. Items are randomly ordered by repeated Binomial(count, 0.5) splits, and only
    the side containing the n-th item needs to be split again.
    """
    sampled = np.zeros_like(colours)
    while sampled.sum() < n:
        left_counts = rng.binomial(colours, 0.5)
        if sampled.sum() + left_counts.sum() <= n:
            sampled = sampled + left_counts
            colours = colours - left_counts
        else:
            colours = left_counts
    return sampled
