"""Rounding expressions that are robust to floating-point representation error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(total: str, count: str) -> Column:
    """Divide two integer columns and round half away from zero to two decimals. Return 0 where ``count`` is 0.

    Integer arithmetic ensures 41/40 rounds to 1.03, even though the nearest double is just below 1.025.
    """
    hundredths = f"(200 * `{total}` + IF(`{total}` < 0, -`{count}`, `{count}`)) div (2 * `{count}`)"
    return F.expr(f"IF(`{count}` = 0, 0D, ({hundredths}) / 100D)")


def ratio_half_even(total: Column, count: Column) -> Column:
    """Divide two integer columns and round half to even to two decimals."""
    return F.bround(total.cast("decimal(20,0)") / count.cast("decimal(20,0)"), 2).cast(
        "double"
    )


def round_nine_decimals(value: Column) -> Column:
    """Round to nine decimals to remove floating-point noise, so mathematically equal values compare equal."""
    return F.floor(value * 1e9 + 0.5) / 1e9


def round_two_decimals(value: Column) -> Column:
    """Round half to even to two decimals, detecting ties at nine decimals of precision."""
    return F.rint(F.floor(value * 1e9 + 0.5) / 1e7) / 100


def clip(value: Column, bounds: tuple[float, float]) -> Column:
    """Clip a non-null value to the given bounds."""
    return F.least(F.greatest(value, F.lit(float(bounds[0]))), F.lit(float(bounds[1])))
