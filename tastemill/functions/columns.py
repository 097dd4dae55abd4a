"""General-purpose column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def recode(column: str, codes: Mapping) -> Column:
    """Map column values to their codes, returning null for unmapped values."""
    return F.try_element_at(
        F.create_map(*(F.lit(part) for pair in codes.items() for part in pair)), column
    )


def with_optimizer_barrier(value: Column) -> Column:
    """Wrap an expensive, reused top-level column to prevent repeated evaluation. The value is unchanged.

    The optimiser inlines a column's expression into every filter that references it, but cannot inline the
    output of a generator.
    """
    return F.explode(F.array(value))


def counts_per_day(
    days: Sequence[date], condition: str = "true", date_column: str = "file_date"
) -> Column:
    """Aggregate rows matching ``condition`` into an array of per-day counts. Intended for a small number of days."""
    count_exprs = (
        f"count(IF({date_column} = DATE '{day}' AND ({condition}), 1, NULL))"
        for day in days
    )
    return F.expr(f"array({', '.join(count_exprs)})")
