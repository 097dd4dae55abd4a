"""Merkle manifest of a dataset: a root digest that commits to every row, with a short inclusion proof per row.

Each group of rows, such as a language, has a hash tree over its rows in id order. The group roots (*subroots*) are the
leaves of a top-level tree. A parent is the SHA-256 of its children's hexadecimal digests.

Trees are split into *tiers* of aligned subtrees, or blocks. Each block is stored as one row in van Emde Boas order (see
:mod:`.veb_blocks`), and one tier's block roots are the next tier's leaves. Task memory is therefore bounded by block
size, regardless of group size. Proofs are assembled locally to each block, and only block root proofs are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.llm.frames import arrow_batch_udf, map_batch_streams
from tastemill.llm.veb_blocks import DIGEST_BYTES, Block
from tastemill.operators.ranking import (
    explode_range,
    number_rows,
    number_rows_within_groups,
)
from tastemill.operators.skew import (
    explode_salts,
    isolated_lookup,
    salt_count,
    assign_salt,
    lookup,
)
from tastemill.runtime import materialize
from tastemill.sources.files import HadoopFileSystem

PROOF_TYPE = "array<struct<before: string, after: string>>"

_UPPER_PROOF_TYPE = f"struct<subroot: string, proof: {PROOF_TYPE}>"
_BLOCK_KEY = ["tree", "block"]
_BLOCK_ROOT = f"substring(nodes, 1, {DIGEST_BYTES})"


@dataclass(frozen=True)
class TreeShape:
    """The tree layout and the ordered columns hashed into each leaf.

    A block has up to ``block_height`` levels above its leaves. This bounds task memory and does not affect digests.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    id_column: str = "doc_id"
    group_column: str = "lang"
    arity: int = 8
    block_height: int = 4

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_height < 1:
            raise ValueError(
                "a tree needs an arity of at least 2 and blocks of at least one level"
            )

    @property
    def block_leaves(self) -> int:
        return self.arity**self.block_height


@dataclass(frozen=True)
class Manifest:
    """A Merkle tree with ``leaves`` ``(id, leaf, tree, position)`` and ``groups`` ``(group, tree, n_leaves, subroot)``.

    Each of the ``tiers`` has schema ``(tree, block, height, n_leaves, nodes)``. The first ``n_group_tiers`` belong to
    the per-group trees and the rest to the top-level tree. ``root`` is ``None`` for an empty dataset.
    """

    shape: TreeShape
    root: str | None
    leaves: DataFrame
    groups: DataFrame
    tiers: Sequence[DataFrame]
    n_group_tiers: int

    def write(self, folder: str) -> None:
        """Write the tables to a new folder. ``manifest.json`` holds the root and is written last as a commit marker."""
        tables = {"leaves": self.leaves, "groups": self.groups} | {
            f"tier-{i}": t for i, t in enumerate(self.tiers)
        }
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}")
        metadata = {
            "root": self.root,
            "shape": asdict(self.shape),
            "tiers": [self.n_group_tiers, len(self.tiers)],
        }
        HadoopFileSystem(self.leaves.sparkSession, folder).publish_line(
            f"{folder}/manifest.json", json.dumps(metadata)
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Manifest:
        metadata = json.loads(
            HadoopFileSystem(spark, folder).first_line(f"{folder}/manifest.json")
        )
        n_group_tiers, n_tiers = metadata["tiers"]
        table_names = ["leaves", "groups", *(f"tier-{i}" for i in range(n_tiers))]
        leaves_df, groups_df, *tiers = (
            spark.read.parquet(f"{folder}/{name}") for name in table_names
        )
        return cls(
            TreeShape(**metadata["shape"]),
            metadata["root"],
            leaves_df,
            groups_df,
            tiers,
            n_group_tiers,
        )

    def proofs(self, targets_df: DataFrame | None = None) -> DataFrame:
        """Add ``subroot`` and ``proof`` to all ``leaves``, or to materialised rows keyed by ``tree`` and ``position``.

        A proof has one step per level from leaf to root: the sibling digests ``before`` and ``after`` the path's node.
        """
        return self._with_proofs(self.leaves if targets_df is None else targets_df, 0)

    def _with_proofs(self, targets_df: DataFrame, tier: int) -> DataFrame:
        block_size = self.shape.block_leaves
        requests_df = targets_df.selectExpr(
            "tree",
            f"position div {block_size} AS block",
            f"struct(position % {block_size} AS slot, struct(*) AS row) AS request",
        )
        # A leaf can be requested any number of times, so salt each block's requests to avoid skew.
        requested_blocks_df = materialize(
            requests_df.groupBy(*_BLOCK_KEY).agg(
                salt_count("count(*)", block_size).alias("lanes")
            )
        )
        salted_df = isolated_lookup(
            requests_df, requested_blocks_df, _BLOCK_KEY
        ).withColumn("lane", assign_salt(F.col("lanes"), "request"))
        batched_df = salted_df.groupBy(*_BLOCK_KEY, "lane").agg(
            F.collect_list("request").alias("requests")
        )

        blocks_df = self.tiers[tier].join(
            self._above(requested_blocks_df, tier), _BLOCK_KEY
        )
        if tier + 1 == self.n_group_tiers:
            # Propagate the subroot down through the blocks to avoid a row-level join on the group key.
            blocks_df = blocks_df.withColumn(
                "above",
                F.expr(f"struct(lower(hex({_BLOCK_ROOT})) AS subroot, above.proof)"),
            )
        joined_df = batched_df.join(
            blocks_df.withColumn("lane", explode_salts(F.col("lanes"))),
            [*_BLOCK_KEY, "lane"],
        )
        paths_df = map_batch_streams(
            joined_df.select("requests", "height", "n_leaves", "nodes", "above"),
            _make_path_reader(self.shape.arity),
            StructType.fromDDL(f"inside {PROOF_TYPE}, above {_UPPER_PROOF_TYPE}").add(
                "row", targets_df.schema
            ),
        )
        return paths_df.selectExpr(
            "row.*", "above.subroot", "concat(inside, above.proof) AS proof"
        )

    def _above(self, blocks_df: DataFrame, tier: int) -> DataFrame:
        """Add the proof of each block's root, which is a leaf of the next tier."""
        if tier + 1 == len(self.tiers):
            return blocks_df.withColumn(
                "above", F.struct(F.lit(None), F.array()).cast(_UPPER_PROOF_TYPE)
            )
        tree_expr, position_expr = (
            ("0L", "tree") if tier + 1 == self.n_group_tiers else ("tree", "block")
        )
        roots_df = blocks_df.selectExpr(
            f"{tree_expr} AS tree", f"{position_expr} AS position", "struct(*) AS below"
        )
        return self._with_proofs(roots_df, tier + 1).selectExpr(
            "below.*", "struct(subroot, proof) AS above"
        )


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return a row's SHA-256. Nulls are encoded as ``-`` and other values as ``<bytes>:<value>`` to avoid ambiguity."""
    values = (F.col(name).cast("string") for name in fields)
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")
        )
        for v in values
    )
    return F.sha2(F.concat(*encoded), 256)


def root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof. Comparing it with a trusted root is enough to verify a row."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def build_manifest(docs: DataFrame, shape: TreeShape = TreeShape()) -> Manifest:
    """Hash every row in full and build the Merkle trees. Only the digests are shuffled.

    Every row becomes a leaf, including duplicates. Null ids and the null group sort first, and ties on id are broken
    by digest. Null and empty values hash differently. Columns not listed in ``shape`` are ignored.
    """
    hashed_df = docs.select(
        shape.group_column, shape.id_column, leaf_digest(shape.fields)
    ).toDF("group", "id", "leaf")
    ranked_df, sizes_df = number_rows_within_groups(
        materialize(hashed_df), ["group"], ["id", "leaf"], "position"
    )
    trees_df, metrics = number_rows(
        sizes_df.toDF("group", "width"),
        ["group"],
        "tree",
        start=0,
        widest=F.max("width"),
    )
    leaves_df = lookup(ranked_df, trees_df, "group", match_nulls=True)

    group_tiers = _build_tiers(
        leaves_df.withColumn("digest", F.unhex("leaf")), metrics["widest"] or 0, shape
    )
    subroots_df = group_tiers[-1].selectExpr("tree", f"{_BLOCK_ROOT} AS digest")
    top_leaves_df = subroots_df.selectExpr(
        "0L AS tree", "tree AS position", f"{metrics['n_rows']}L AS width", "digest"
    )
    top_tiers = _build_tiers(top_leaves_df, metrics["n_rows"], shape)

    root_row = top_tiers[-1].selectExpr(_BLOCK_ROOT).first()
    groups_df = trees_df.join(subroots_df, "tree").selectExpr(
        "group", "tree", "width AS n_leaves", "lower(hex(digest)) subroot"
    )
    leaves_df = leaves_df.select("id", "leaf", "tree", "position")
    return Manifest(
        shape,
        root_row and root_row[0].hex(),
        leaves_df,
        groups_df,
        group_tiers + top_tiers,
        len(group_tiers),
    )


def verify_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify each row against the manifest. The input may be any subset of the dataset, in any order.

    Returns the id, the recorded ``leaf`` with its ``subroot``, ``root`` and ``proof``, the ``folded_root`` recomputed
    from the current row, and a ``verified`` flag. Rows match leaves by id (null-safe), preferring an equal digest and
    falling back to the first leaf. Duplicate rows map to successive matching leaves, and any extras reuse the last.
    A row whose id is not in the manifest has no leaf or proof, and fails verification.
    """
    shape = manifest.shape
    location_expr = "struct(tree, position, leaf)"
    actual_df = (
        docs.select(shape.id_column, leaf_digest(shape.fields))
        .toDF("id", "digest")
        .groupBy("id", "digest")
        .count()
    )
    expected_df = manifest.leaves.groupBy("id", F.col("leaf").alias("digest")).agg(
        F.expr("min(tree) AS tree"),
        F.expr("min(position) AS position"),
        F.expr("count(*) AS n_equal"),
    )
    first_leaf_df = manifest.leaves.groupBy("id").agg(
        F.expr(f"min({location_expr}) AS first")
    )
    matched_df = lookup(
        lookup(actual_df, expected_df, ["id", "digest"], "left", True),
        first_leaf_df,
        "id",
        "left",
        True,
    )
    exploded_df = explode_range(matched_df, F.col("count"), "copy").selectExpr(
        "id",
        "digest",
        "copy",
        "IF(n_equal IS NULL, first.leaf, digest) AS leaf",
        "coalesce(tree, first.tree) AS tree",
        "coalesce(position + least(copy, n_equal - 1), first.position) AS position",
    )
    exploded_df = materialize(exploded_df)
    proofs_df = manifest.proofs(exploded_df.filter("tree IS NOT NULL")).withColumn(
        "folded_root", root_from_proof("digest", "proof")
    )
    root = F.lit(manifest.root).cast("string")
    return proofs_df.unionByName(
        exploded_df.filter("tree IS NULL"), allowMissingColumns=True
    ).select(
        F.col("id").alias(shape.id_column),
        "leaf",
        "subroot",
        root.alias("root"),
        "proof",
        "folded_root",
        F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"),
    )


def _build_tiers(
    nodes_df: DataFrame, max_width: int, shape: TreeShape
) -> list[DataFrame]:
    """Materialise tiers of blocks over ``(tree, position, width, digest)`` until each tree has a single root block.

    ``width`` is a tree's input node count. Trees that reach their root early are padded with blocks of height 0.
    """
    arity = shape.arity
    block_size = shape.block_leaves

    def build_blocks(blocks: pa.Array) -> pa.Array:
        encoded = (
            Block(arity, row["height"], row["n_leaves"]).build(row["leaves"])
            for row in blocks.to_pylist()
        )
        return pa.array(encoded, pa.binary())

    height_expr = " + ".join(
        f"int(min(width) > {arity**level})" for level in range(shape.block_height)
    )
    blocks_df = nodes_df.groupBy(
        "tree", F.expr(f"position div {block_size} AS block")
    ).agg(
        F.expr(f"{height_expr} AS height"),
        F.expr("int(count(*)) AS n_leaves"),
        F.expr(f"(min(width) + {block_size - 1}) div {block_size} AS n_blocks"),
        F.expr("listagg(digest) WITHIN GROUP (ORDER BY position) AS leaves"),
    )
    block_nodes = arrow_batch_udf(nodes_df.sparkSession, build_blocks, "binary")(
        F.struct("height", "n_leaves", "leaves")
    )
    tier_df = materialize(blocks_df.withColumn("nodes", block_nodes).drop("leaves"))
    roots_df = tier_df.selectExpr(
        "tree", "block AS position", "n_blocks AS width", f"{_BLOCK_ROOT} AS digest"
    )
    return [
        tier_df.drop("n_blocks"),
        *(
            _build_tiers(roots_df, -(-max_width // block_size), shape)
            if max_width > block_size
            else []
        ),
    ]


def _make_path_reader(arity: int):
    def read_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for requests, height, n_leaves, nodes, upper_proof in zip(
                *batch.columns, strict=True
            ):
                slots, rows = requests.values.flatten()
                block_paths = Block(arity, height.as_py(), n_leaves.as_py()).paths(
                    nodes.as_py(), slots.to_numpy()
                )
                yield pa.record_batch(
                    [block_paths, pa.repeat(upper_proof, len(rows)), rows],
                    ["inside", "above", "row"],
                )

    return read_paths
