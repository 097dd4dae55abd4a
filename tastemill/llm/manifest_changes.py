"""Diff two versions of a dataset using their manifests, without reading either dataset."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.manifest import Manifest
from tastemill.llm.veb_blocks import DIGEST_BYTES
from tastemill.operators.skew import lookup
from tastemill.runtime import materialize

_BLOCK_JOIN_KEYS = ["group", "block", "digest"]


def changed_rows(old: Manifest, new: Manifest) -> DataFrame:
    """Return each id whose rows differ, with ``n_removed``, ``n_added`` and ``change`` (added, removed or changed).

    This also detects deleted rows, which inclusion proofs of the remaining rows cannot. Blocks with the same root in
    both versions are skipped, so updates and appends only shuffle the leaves of the affected blocks. An insert or
    delete shifts the subsequent leaves in its group, so those are compared too.

    Duplicate rows are counted individually, null is treated as a regular id, and either dataset may be empty.
    Raises ``ValueError`` if the manifests differ in shape.
    """
    if (
        len(
            {
                replace(manifest.shape, fields=tuple(manifest.shape.fields))
                for manifest in (old, new)
            }
        )
        > 1
    ):
        raise ValueError("only manifests of the same shape can be compared")
    old_leaves_df = _unmatched_block_leaves(old, new)
    new_leaves_df = _unmatched_block_leaves(new, old)
    deltas_df = old_leaves_df.selectExpr("id", "leaf", "-1 AS sign").union(
        new_leaves_df.selectExpr("id", "leaf", "1")
    )
    net_changes_df = (
        deltas_df.groupBy("id", "leaf")
        .agg(F.expr("sum(sign) AS gain"))
        .filter("gain != 0")
    )
    change_counts_df = net_changes_df.groupBy(
        F.col("id").alias(old.shape.id_column)
    ).agg(
        F.expr("sum(greatest(-gain, 0)) AS n_removed"),
        F.expr("sum(greatest(gain, 0)) AS n_added"),
    )
    change_type_expr = "CASE WHEN n_removed = 0 THEN 'added' WHEN n_added = 0 THEN 'removed' ELSE 'changed' END"
    return change_counts_df.withColumn("change", F.expr(change_type_expr))


def _unmatched_block_leaves(left: Manifest, right: Manifest) -> DataFrame:
    """Return the leaves of tier-0 blocks in ``left`` with no identical block at the same position in ``right``."""
    unmatched_df = lookup(
        _block_roots(left),
        _block_roots(right),
        _BLOCK_JOIN_KEYS,
        "left_anti",
        match_nulls=True,
    )
    leaves_df = left.leaves.withColumn(
        "block", F.expr(f"position div {left.shape.block_leaves}")
    )
    return lookup(
        leaves_df,
        materialize(unmatched_df.select("tree", "block")),
        ["tree", "block"],
        "left_semi",
    )


def _block_roots(manifest: Manifest) -> DataFrame:
    roots_df = manifest.tiers[0].selectExpr(
        "tree", "block", f"substring(nodes, 1, {DIGEST_BYTES}) AS digest"
    )
    return lookup(roots_df, manifest.groups.select("tree", "group"), "tree")
