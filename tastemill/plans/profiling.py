"""Profile a table in one run and publish all metrics as a single report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators import statistics
from tastemill.runtime import concurrently, materialize
from tastemill.sources.warehouse import Warehouse

ACTIVE_RATINGS_SQL = """
    SELECT r.rating_id, r.user_id, r.anime_id, r.rating, c.genre, c.type, c.episodes
    FROM ratings r JOIN catalog c ON c.anime_id = r.anime_id
    WHERE NOT c.deleted
"""


@dataclass(frozen=True)
class ProfileSpec:
    """Profiling configuration. ``boxes`` pairs each box plot variable with a grouping column or ``None``.

    ``scatter`` maps a target to the variables that are plotted against it.
    """

    histograms: Mapping[str, int] = field(default_factory=dict)
    shares: Sequence[str] = ()
    boxes: Sequence[tuple[str, str | None]] = ()
    scatter: Mapping[str, Sequence[str]] = field(default_factory=dict)
    correlations: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        groups = (
            self.histograms,
            self.shares,
            *self.boxes,
            self.scatter,
            *self.scatter.values(),
            self.correlations,
        )
        return sorted({name for group in groups for name in group if name})


RATINGS_PROFILE = ProfileSpec(
    histograms={"rating": 10, "episodes": 50},
    shares=["type"],
    boxes=[("episodes", None), ("rating", "type")],
    scatter={"rating": ["episodes", "type"]},
    correlations=["episodes", "rating"],
)


def compute_profile_metrics(df: DataFrame, spec: ProfileSpec) -> DataFrame:
    """Compute the metrics in ``spec`` as ``(section, variable, label, measure, figure)`` rows.

    The input is read once, so all metrics are consistent with each other.
    """
    weight_col = "_weight"
    counts = materialize(df.groupBy(*spec.columns).agg(F.count("*").alias(weight_col)))

    def build_section(
        name: str, stats: DataFrame, variable: str, label: str, measure: str, value: str
    ) -> DataFrame:
        exprs = (
            f"'{name}'",
            variable,
            f"string({label})",
            f"string({measure})",
            f"double({value})",
        )
        return stats.selectExpr(*exprs).toDF(
            "section", "variable", "label", "measure", "figure"
        )

    def build_box_section(box_spec: tuple[str, str | None]) -> DataFrame:
        variable, group_col = box_spec
        group_by = [group_col] if group_col else []
        stats = statistics.unpivot_box_stats(
            statistics.box_stats(counts, [variable], group_by, weight_col),
            [*group_by, "variable"],
        )
        return build_section(
            "box",
            stats,
            "variable",
            f"`{group_col}`" if group_col else "''",
            "measure",
            "figure",
        )

    sections = concurrently(df.sparkSession, build_box_section, spec.boxes)
    if spec.histograms:
        bins = statistics.histograms(counts, spec.histograms, weight_col)
        sections.append(build_section("histogram", bins, "variable", "bin", "'n'", "n"))
    if spec.shares:
        shares = statistics.category_shares(counts, spec.shares, weight_col)
        sections.append(
            build_section("share", shares, "variable", "category", "'pct'", "pct")
        )
    for target, variables in spec.scatter.items():
        points = statistics.scatter_counts(counts, target, variables, weight_col)
        sections.append(
            build_section("scatter", points, "variable", "x", f"`{target}`", "n")
        )
    if spec.correlations:
        matrix = statistics.correlations(counts, spec.correlations, weight_col)
        sections.append(
            build_section("correlation", matrix, "var_a", "var_b", "'r'", "r")
        )
    return reduce(DataFrame.unionByName, sections)


def publish_profile(
    warehouse: Warehouse,
    source: str | DataFrame = ACTIVE_RATINGS_SQL,
    spec: ProfileSpec = RATINGS_PROFILE,
    name: str = "ratings_profile",
) -> DataFrame:
    """Profile a warehouse SQL query or a DataFrame, and overwrite the report table ``name``."""
    df = warehouse.sql(source) if isinstance(source, str) else source
    return warehouse.publish(name, compute_profile_metrics(df, spec))
