"""Data skew handling: keep a hot key's rows from being processed by a single task.

Aggregations and top-k limits are applied map-side first, so skew only affects joins and operations that collect
all rows of a key. Joins use :func:`lookup`. Collecting operations split a hot key into several *salt buckets*.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tastemill.runtime import compute_task_count

MOST_ROWS_GROUPED_PER_TASK = 1_000_000
MOST_KEYS_BROADCAST = 500_000


def lookup(
    rows: DataFrame,
    per_key: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup table with one or a few rows per key, preserving column order.

    This is a plain equi-join, so filters and partitioning propagate through it. Spark broadcasts ``per_key`` if it
    finds it small enough; otherwise adaptive query execution splits the hot key across tasks.
    """
    return _join_lookup(
        rows,
        per_key,
        on,
        how,
        lambda left, right: f"`{left}` {'<=>' if match_nulls else '='} `{right}`",
    )


def isolated_lookup(
    rows: DataFrame, per_key: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a :func:`lookup` without sharing a shuffle with an adjacent aggregate, window or join on the same key.

    A shared shuffle would prevent Spark from splitting the hot key. Joining on a derived key as well produces
    a partitioning that only another isolated lookup on the same key can reuse.
    """

    def build_predicate(left: str, right: str) -> str:
        derived_key = (
            "~`{}`"
            if isinstance(per_key.schema[left].dataType, IntegralType)
            else "hash(`{}`)"
        )
        return f"`{left}` = `{right}` AND {derived_key.format(left)} = {derived_key.format(right)}"

    return _join_lookup(rows, per_key, on, how, build_predicate)


def _join_lookup(
    rows: DataFrame,
    per_key: DataFrame,
    on: str | Sequence[str],
    how: str,
    build_predicate: Callable[[str, str], str],
) -> DataFrame:
    key_aliases = {
        key: f"_their_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    while not set(key_aliases.values()).isdisjoint(rows.columns):
        key_aliases = {key: f"_{alias}" for key, alias in key_aliases.items()}
    condition = F.expr(
        " AND ".join(build_predicate(*key_pair) for key_pair in key_aliases.items())
    )
    return rows.join(per_key.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def hint_shuffle_hash(per_key: DataFrame, n_keys: int) -> DataFrame:
    """Hint a shuffle hash join if ``per_key`` is too large to broadcast, to avoid buffering and sorting rows."""
    return per_key.hint("shuffle_hash") if n_keys > MOST_KEYS_BROADCAST else per_key


def group_by_high_cardinality(
    rows: DataFrame, keys: Sequence[str], n_rows: int
) -> GroupedData:
    """Group up to ``n_rows`` rows with only a few rows per key, for fixed-size aggregates.

    Map-side aggregation would buffer an entry for nearly every row with little benefit. Large tables are therefore
    repartitioned by key first, with enough partitions to keep the rows per task bounded as the table grows.
    """
    if n_rows > MOST_ROWS_GROUPED_PER_TASK:
        rows = rows.repartition(
            compute_task_count(
                rows.sparkSession, n_rows, 1, MOST_ROWS_GROUPED_PER_TASK
            ),
            *keys,
        )
    return rows.groupBy(*keys)


def salt_count(n_rows: str, rows_per_bucket: int) -> Column:
    """Return the number of salt buckets for a key with ``n_rows`` rows. Only hot keys get more than one."""
    return F.expr(f"int(greatest(ceil(({n_rows}) / {rows_per_bucket}), 1))")


def assign_salt(n_buckets: Column, *hash_cols: str) -> Column:
    """Assign each row a 0-based salt bucket by hashing ``hash_cols``."""
    return F.pmod(F.xxhash64(*hash_cols), n_buckets).cast("int")


def explode_salts(n_buckets: Column) -> Column:
    """Replicate a key's row once per salt bucket."""
    return F.explode(F.sequence(F.lit(0), n_buckets - 1))
