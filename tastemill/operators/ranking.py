"""Ranking, top-k and running totals that avoid moving a whole table or a skewed group into one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.operators.skew import lookup
from tastemill.runtime import MaterializedResult, materialize, store

# monotonically_increasing_id() stores the row offset in this many low bits and the partition ID in the upper bits.
_POSITION_BITS = 33

ROWS_PER_WINDOW = 1_000_000
RANGE_STEP = 4096


def top_k(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, or of the whole table, with a 1-based rank in ``place``.

    Spark limits each group to ``k`` rows per task before the shuffle, so skewed groups add no extra cost.
    This applies for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    if not by:
        rows = rows.orderBy(*order_by).limit(k)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(f"place <= {int(k)}")


def get_latest_per_key(rows: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key."""
    return top_k(rows, key, [F.desc(order_by)], 1).drop("place")


def number_rows(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    start: int = 1,
    **measures: Column,
) -> MaterializedResult:
    """Assign consecutive row numbers by the total ordering ``order_by``, or in input order if it is empty.

    Each partition is numbered independently, and only partition sizes are collected. Partitions are materialized
    first, so row numbers are stable across task retries. The ``measures`` are computed during that write.
    """
    if order_by:
        rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partition_id = f"int(shiftright(_place, {_POSITION_BITS}))"
    row_offset = f"(_place & {(1 << _POSITION_BITS) - 1})"
    with_ids, metrics = store(
        rows.withColumn("_place", F.monotonically_increasing_id()),
        last_part=F.expr(f"max({partition_id})"),
        **measures,
    )
    max_partition_id = metrics.pop("last_part") or 0
    partition_sizes = (
        dict(with_ids.groupBy(F.expr(partition_id)).count().collect())
        if max_partition_id
        else {}
    )
    partition_offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max_partition_id)), initial=start
    )
    row_number = f"array({', '.join(f'{offset}L' for offset in partition_offsets)})[{partition_id}] + {row_offset}"
    return MaterializedResult(
        with_ids.withColumn(name, F.expr(row_number)).drop("_place"), metrics
    )


def number_rows_within_groups(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str], name: str
) -> tuple[DataFrame, DataFrame]:
    """Assign 0-based row numbers within groups of any size. Return the numbered rows and each group's ``size``."""
    numbered = number_rows(rows, [*by, *order_by], name).rows
    groups = materialize(
        numbered.groupBy(*by).agg(
            F.expr(f"min({name}) AS _first"), F.expr("count(*) AS size")
        )
    )
    with_offsets = lookup(numbered, groups.drop("size"), by, match_nulls=True)
    return with_offsets.withColumn(name, F.expr(f"{name} - _first")).drop(
        "_first"
    ), groups.drop("_first")


def with_running_total(
    rows: DataFrame, by: Sequence[str], order_by: str, weight: str
) -> DataFrame:
    """Add the sum of ``weight`` over the group's preceding rows as ``before``, and over all its rows as ``total``.

    Small tables use one window per group. Large tables are range-partitioned: each partition is summed
    independently, then offset by the totals of the preceding partitions.
    """

    def add_window_totals(
        df: DataFrame, partition_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols)
        running_sum = F.sum(weight).over(
            window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumns(
            {"before": running_sum - F.col(weight), "total": F.sum(weight).over(window)}
        )

    rows, metrics = store(rows)
    if metrics["n_rows"] <= ROWS_PER_WINDOW:
        return add_window_totals(rows, by, order_by)
    range_keys = [*by, "_range"]
    partitioned = rows.repartitionByRange(
        metrics["n_rows"] // ROWS_PER_WINDOW + 1, *by, order_by
    )
    partitioned = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    offsets = add_window_totals(
        partitioned.groupBy(*range_keys).agg(F.sum(weight).alias(weight)), by, "_range"
    )
    offsets = offsets.selectExpr(*range_keys, "before AS _shift", "total")
    joined = lookup(
        add_window_totals(partitioned, range_keys, order_by).drop("total"),
        offsets,
        range_keys,
        match_nulls=True,
    )
    return joined.withColumn("before", F.expr("before + _shift")).drop(
        "_range", "_shift"
    )


def explode_range(rows: DataFrame, length: Column, name: str) -> DataFrame:
    """Repeat each row for ``name`` = 0 .. ``length`` - 1, distributing long ranges across tasks."""
    return (
        rows.withColumn("_length", length.cast("bigint"))
        .filter("_length > 0")
        .withColumn(
            "_from", F.expr(f"explode(sequence(0L, _length - 1, {RANGE_STEP}L))")
        )
        .repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        .withColumn(
            name,
            F.expr(
                f"explode(sequence(_from, least(_from + {RANGE_STEP}, _length) - 1))"
            ),
        )
        .drop("_length", "_from")
    )
