"""Partition a corpus into ordered shards of near-equal byte size using histogram sort (Kale and Krishnan, 1993).

Each pass over a table of keys and sizes counts the exact bytes below candidate boundaries (probes) and adds probes
wherever a splitter is still too far from its target. The full rows are shuffled once, into key *ranges* held in a
lookup table, so collected data and plan size grow only with the shard count. Only built-in functions are used.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.llm.frames import unique_column_name
from tastemill.operators.ranking import number_rows_within_groups, with_running_total
from tastemill.operators.skew import isolated_lookup, lookup
from tastemill.runtime import MaterializedResult, materialize, store

TOLERANCE = 0.001
PROBES_PER_PASS = 4096
MIN_PROBES_PER_SPLITTER = 16
ID_BITS = 23

# A range up to this size is ranked in a single task, provided its row count is also low in relative or absolute terms.
MOST_RANGE_BYTES = 512 << 20
MIN_RANGES = 1024
MIN_ROWS_PER_RANGE = 128


class HistogramBin(NamedTuple):
    """Statistics for the rows between two adjacent probes."""

    least_key: int
    greatest_key: int
    n_rows: int
    n_bytes: int


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = TOLERANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Shuffle documents into shards of near-equal byte size, adding or replacing ``size``, ``shard`` and ``slot``.

    A document's size is its text's UTF-8 byte length plus 1 for a separator, so a null text has size 1. Rows are ordered
    by text hash, then id hash, then a row id that only breaks ties between duplicate rows. Duplicates are therefore
    adjacent, and are split across shards only when needed to meet the tolerance. Input order affects only the
    relative order of rows with the same text and id.
    Documents are never split, however long. Other columns are passed through, and empty input returns no rows.
    """
    sized = docs.withColumn(
        "size", F.coalesce(F.octet_length(text_column), F.lit(0)).cast("bigint") + 1
    )
    key = _document_key(text_column, id_column)
    sizes = _store_row_sizes(sized, key, F.col("size"))
    return _range_partition_and_rank(
        sized,
        key,
        sizes,
        _find_splitters(sizes, n_shards, tolerance, part_keys=True),
        [id_column],
    )


def histogram_sort(
    rows: DataFrame,
    key: Column,
    size: Column,
    n_shards: int,
    tolerance: float = TOLERANCE,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add or replace ``shard`` and a consecutive ``slot`` within it, both zero-based and ordered by an integer ``key``.

    Each shard's byte offset deviates from its target by at most ``tolerance`` of a shard or half the largest row, unless
    rows with the same key span the boundary: those stay together, ordered by ``ties``. Null keys sort first and null
    sizes count as 0. Small inputs may leave shards empty. ``rows`` is read twice, so its keys must be deterministic.
    """
    key = F.coalesce(key.cast("bigint"), F.lit(-(2**63)))
    sizes = _store_row_sizes(rows, key, size)
    return _range_partition_and_rank(
        rows,
        key,
        sizes,
        _find_splitters(sizes, n_shards, tolerance, part_keys=False),
        ties,
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write Parquet files to a new directory, partitioned by ``shard``. ``slot`` gives the row order within a shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _document_key(text_column: str, id_column: str) -> Column:
    """Build a sort key with the text hash in the high bits and the id hash in the low bits."""
    text_hash = F.shiftleft(
        F.shiftright(F.xxhash64(F.coalesce(text_column, F.lit(""))), ID_BITS), ID_BITS
    )
    return text_hash.bitwiseOR(
        F.shiftrightunsigned(F.xxhash64(id_column), 64 - ID_BITS)
    )


def _store_row_sizes(rows: DataFrame, key: Column, size: Column) -> MaterializedResult:
    sizes = rows.select(
        key.alias("key"), F.coalesce(size.cast("bigint"), F.lit(0)).alias("size")
    )
    metrics = {
        "least": F.min("key"),
        "greatest": F.max("key"),
        "total": F.sum("size"),
        "largest": F.max("size"),
    }
    return store(
        sizes, **{name: F.zeroifnull(metric) for name, metric in metrics.items()}
    )


def _range_partition_and_rank(
    rows: DataFrame,
    key: Column,
    sizes: MaterializedResult,
    splitters: list[int],
    ties: Sequence[str],
) -> DataFrame:
    """Partition rows by key range to spread each shard over many tasks, then rank them from each range's offset."""
    stats = sizes.facts
    max_rows = max(stats["n_rows"] // MIN_RANGES, MIN_ROWS_PER_RANGE)
    n_ranges = 8 * max(
        stats["n_rows"] // max_rows, stats["total"] // MOST_RANGE_BYTES, 1
    )
    shift = ((stats["greatest"] - stats["least"]) // n_ranges).bit_length()
    range_counts = sizes.rows.groupBy(F.shiftright("key", shift).alias("range")).agg(
        F.expr("count(*) AS n"),
        F.expr(f"count(*) > {max_rows} OR sum(size) > {MOST_RANGE_BYTES} AS hot"),
    )
    ranges, range_stats = store(
        with_running_total(range_counts, [], "range", "n"), any_hot=F.max("hot")
    )

    key_col, range_col, offset_col, rank_col = (
        unique_column_name(rows, hint) for hint in ("key", "part", "first", "place")
    )
    normal_ranges, hot_ranges = (
        ranges.filter(condition).select("range", "before").toDF(range_col, offset_col)
        for condition in ("NOT hot", "hot")
    )
    keyed = rows.withColumn(key_col, key).withColumn(
        range_col, F.shiftright(key_col, shift)
    )
    ranked = lookup(
        (
            isolated_lookup(keyed, hot_ranges, range_col, "left_anti")
            if range_stats["any_hot"]
            else keyed
        ),
        normal_ranges,
        range_col,
    )
    ranked = ranked.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(range_col).orderBy(key_col, *ties)) - 1,
    )
    if range_stats["any_hot"]:
        ranked = ranked.union(
            _with_distributed_rank(
                lookup(keyed, hot_ranges, range_col), range_col, [key_col, *ties]
            )
        )
    global_rank = F.col(offset_col) + F.col(rank_col)
    shard_offsets = [0, *splitters]
    sharded = ranked.withColumn("shard", _bisect_right(global_rank, shard_offsets) - 1)
    return sharded.withColumn(
        "slot", global_rank - F.get(_array_literal(shard_offsets), "shard")
    ).drop(key_col, range_col, offset_col, rank_col)


def _with_distributed_rank(
    rows: DataFrame, partition_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Append each row's rank within ``partition_col``, breaking ties in ``order_by`` with a unique row id."""
    packed = rows.select(
        partition_col,
        F.struct(*order_by),
        F.monotonically_increasing_id(),
        F.struct("*"),
    )
    materialized = materialize(packed.toDF("part", "by", "copy", "row"))
    ranked, _ = number_rows_within_groups(
        materialized, ["part"], ["by", "copy"], "place"
    )
    return ranked.select("row.*", "place")


def _find_splitters(
    sizes: MaterializedResult, n_shards: int, tolerance: float, part_keys: bool
) -> list[int]:
    """Return the starting row offset of every shard except the first.

    With ``part_keys``, rows with the same key are assumed to be equal in size and may be split across shards.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    stats = sizes.facts
    bins = [
        HistogramBin(stats["least"], stats["greatest"], stats["n_rows"], stats["total"])
    ]
    max_error = max(tolerance * stats["total"] / n_shards, stats["largest"] / 2)
    targets = [stats["total"] * shard / n_shards for shard in range(1, n_shards)]
    splitters = []
    while True:
        resolved, unresolved = _resolve_splitters(targets, bins, max_error, part_keys)
        splitters = splitters + resolved
        targets = [target for target, _ in unresolved]
        if not unresolved:
            return sorted(splitters)
        probes_per_target = max(
            PROBES_PER_PASS // len(unresolved), MIN_PROBES_PER_SPLITTER
        )
        targets_per_bin = Counter(bin_ for _, bin_ in unresolved)
        probes = {
            probe
            for bin_, n_targets in targets_per_bin.items()
            for probe in _generate_probes(bin_, n_targets * probes_per_target)
        }
        bins = _histogram(
            sizes.rows, sorted(probes | {bin_.least_key for bin_ in bins})
        )


def _resolve_splitters(
    targets: list[float], bins: list[HistogramBin], max_error: float, part_keys: bool
) -> tuple[list[int], list[tuple[float, HistogramBin]]]:
    """Return the resolved splitters, and a ``(target, bin)`` pair for each target that needs finer probes."""
    byte_offsets = list(accumulate((bin_.n_bytes for bin_ in bins[:-1]), initial=0))
    row_offsets = list(accumulate((bin_.n_rows for bin_ in bins), initial=0))
    resolved = []
    unresolved = []
    for target in targets:
        i = bisect_right(byte_offsets, target) - 1
        bin_, offset_in_bin = bins[i], target - byte_offsets[i]
        error, splitter = min(
            (offset_in_bin, row_offsets[i]),
            (bin_.n_bytes - offset_in_bin, row_offsets[i + 1]),
        )
        is_single_key = bin_.least_key == bin_.greatest_key
        if error > max_error and is_single_key and part_keys:
            resolved.append(
                row_offsets[i] + round(offset_in_bin / bin_.n_bytes * bin_.n_rows)
            )
        elif error <= max_error or is_single_key:
            resolved.append(splitter)
        else:
            unresolved.append((target, bin_))
    return resolved, unresolved


def _generate_probes(bin_: HistogramBin, n_parts: int) -> set[int]:
    """Return evenly spaced keys that subdivide a bin, or an empty set for a single-key bin."""
    width = bin_.greatest_key - bin_.least_key + 1
    return {bin_.least_key + width * i // n_parts for i in range(n_parts)} - {
        bin_.least_key
    }


def _histogram(sizes: DataFrame, probes: list[int]) -> list[HistogramBin]:
    binned = sizes.groupBy(_bisect_right(F.col("key"), probes).alias("cell"))
    totals = binned.agg(F.min("key"), F.max("key"), F.count("*"), F.sum("size")).drop(
        "cell"
    )
    return sorted(HistogramBin(*row) for row in totals.collect())


def _bisect_right(key: Column, sorted_values: list[int]) -> Column:
    """Count the ``sorted_values`` less than or equal to ``key`` using binary search."""
    values_array = _array_literal(sorted_values)
    steps = F.lit(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(values_array, count + step - 1) <= key, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)


def _array_literal(values: Sequence[int]) -> Column:
    """Build a constant array that is a single expression in the query plan, regardless of its length."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
