"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.skew import isolated_lookup
from tastemill.runtime import store


def component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where the root is the smallest node in its component.

    ``edges`` contains ``(high, low)`` pairs with ``high > low``. The edge count never increases, and each iteration is
    written to shared storage. High-degree nodes only go through aggregations and joins that can split skewed keys.
    """
    edges, metrics = store(edges.select("high", "low").distinct())
    changed = metrics["n_rows"] > 0
    while changed:
        next_edges = (
            _small_star(_large_star(edges))
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        edges, metrics = store(next_edges, moved=F.max("moved"))
        changed = metrics["moved"]
    return edges.selectExpr("high AS node", "low AS root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = isolated_lookup(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return joined_df.selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node in its neighbourhood."""
    return isolated_lookup(edges, _min_neighbours(edges), "high").selectExpr(
        "IF(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low != lowest AS moved",
    )
