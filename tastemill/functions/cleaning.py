"""Expressions that turn raw CSV text into clean, typed values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strings that represent null in the CSV sources, matched against the entire field.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# HTML entity replacements for catalog text, applied in order. For consistency with existing warehouse data,
# "&gt;" becomes ">;" and "&lt;" is left unchanged.
ENTITY_RULES = (
    ("&amp;", "&"),
    ("&gt", ">"),
    ("&#039;", ""),
    ("&quot;", '"'),
    ("'", ""),
)

_MARKER_LIST = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)


def null_if_missing(column: str) -> Column:
    """Replace missing-value markers in a string column with null."""
    return F.expr(f"IF(`{column}` IN ({_MARKER_LIST}), NULL, `{column}`)")


def has_extra_fields(df: DataFrame) -> Column:
    """Flag records with more fields than the header. Always false for pre-parsed input without ``extra_fields``."""
    return (
        F.col("extra_fields") if "extra_fields" in df.columns else F.lit(False)
    ).alias("extra_fields")


def parse_integer(
    column: str, data_type: str, signed: bool = True, point_zero: bool = True
) -> Column:
    """Parse an integer string as ``data_type``, returning null on malformed input or overflow.

    ``signed`` allows a leading minus, and ``point_zero`` allows a trailing ``.0``.
    """
    pattern = rf"\A{'-?' if signed else ''}[0-9]+{'(?:[.]0)?' if point_zero else ''}\z"
    cast_expr = f"try_cast(substring_index(`{column}`, '.', 1) AS {data_type})"
    return F.expr(f"IF(`{column}` RLIKE r'{pattern}', {cast_expr}, NULL)")


def replace_entities(
    text: Column, rules: Sequence[tuple[str, str]] = ENTITY_RULES
) -> Column:
    """Apply literal replacements in order, each to the output of the previous one."""
    for old, new in rules:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def blank_where(text: Column, condition: Column) -> Column:
    """Replace the text with an empty string where ``condition`` is true or null (as it usually is for null text)."""
    return F.when(~condition, text).otherwise("")
