"""Warehouse table definitions, and checks for the constraints that Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """Raised when rows violate the constraints of their target table."""


class ColumnSpec(NamedTuple):
    """A column and its constraints. Lengths are measured in Unicode code points."""

    name: str
    data_type: str
    required: bool = True
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's columns, its unique ``key`` and an optional foreign key to the catalog (``title_column``)."""

    name: str
    columns: tuple[ColumnSpec, ...]
    key: str
    title_column: str | None = None

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def schema(self) -> str:
        return ", ".join(f"{column.name} {column.data_type}" for column in self.columns)

    def null_rules(self) -> dict[str, Column]:
        """Return violation predicates for the NOT NULL constraints, keyed by rule name."""
        return {f"null_{c.name}": F.isnull(c.name) for c in self.columns if c.required}

    def length_rules(self) -> dict[str, Column]:
        """Return violation predicates for the maximum-length constraints, keyed by rule name."""
        return {
            f"long_{c.name}": F.expr(f"length({c.name}) > {c.max_length}")
            for c in self.columns
            if c.max_length
        }


CATALOG_TABLE = TableSpec(
    "catalog",
    (
        ColumnSpec("anime_id", "bigint"),
        ColumnSpec("name", "string", max_length=150),
        ColumnSpec("genre", "string", max_length=188),
        ColumnSpec("type", "string", max_length=11),
        ColumnSpec("episodes", "smallint", required=False),
        ColumnSpec("synopsis", "string"),
        ColumnSpec("deleted", "boolean"),
    ),
    key="anime_id",
)

RATINGS_TABLE = TableSpec(
    "ratings",
    (
        ColumnSpec("rating_id", "bigint"),
        ColumnSpec("user_id", "bigint"),
        ColumnSpec("anime_id", "bigint"),
        ColumnSpec("rating", "int"),
    ),
    key="rating_id",
    title_column="anime_id",
)


def build_topics_table_spec(text_column: str, n_topics: int) -> TableSpec:
    """Build the spec for per-title topic weights learned from a text column, with one decimal column per topic."""
    key = f"{text_column}_topics_id"
    weights = (
        ColumnSpec(f"{text_column}_topic_{topic}", "decimal(16,4)")
        for topic in range(1, n_topics + 1)
    )
    columns = (ColumnSpec("anime_id", "bigint"), ColumnSpec(key, "bigint"), *weights)
    return TableSpec(f"{text_column}_topics", columns, key, title_column="anime_id")


def count_rule_violations(
    df: DataFrame, rules: Mapping[str, Column], weight: Column | None = None
) -> DataFrame:
    """Evaluate row-level rules in a single pass and return ``(rule, violations)``, including zero counts."""
    row_weight = F.lit(1) if weight is None else weight
    counts = (
        F.coalesce(F.sum(F.when(violated, row_weight)), F.lit(0)).alias(rule)
        for rule, violated in rules.items()
    )
    return df.agg(*counts).unpivot([], list(rules), "rule", "violations")


def count_duplicate_keys(df: DataFrame, key_columns: list[str], rule: str) -> DataFrame:
    """Return ``(rule, violations)`` with the number of key values that occur more than once."""
    return count_rule_violations(
        df.groupBy(*key_columns).count(), {rule: F.col("count") > 1}
    )


def count_violations(
    df: DataFrame, spec: TableSpec, catalog: DataFrame | None = None
) -> DataFrame:
    """Return ``(rule, violations)`` for every constraint of a table."""
    reports = [
        count_rule_violations(df, spec.null_rules() | spec.length_rules()),
        count_duplicate_keys(df, [spec.key], f"duplicate_{spec.key}"),
    ]
    if spec.title_column:
        title_counts = df.groupBy(F.col(spec.title_column).alias("anime_id")).count()
        orphans = title_counts.join(catalog, "anime_id", "left_anti")
        reports.append(
            count_rule_violations(
                orphans, {"unknown_title": F.isnotnull("anime_id")}, F.col("count")
            )
        )
    return reduce(DataFrame.unionByName, reports)


def enforce_constraints(
    df: DataFrame, spec: TableSpec, catalog: DataFrame | None = None
) -> None:
    """Raise :class:`ConstraintViolation` if the rows violate any constraint of the table."""
    if violations := dict(
        count_violations(df, spec, catalog).filter("violations > 0").collect()
    ):
        raise ConstraintViolation(
            f"rows for the table {spec.name} break its constraints: {violations}"
        )
