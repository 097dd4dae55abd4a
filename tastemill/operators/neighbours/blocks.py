"""Partition search queries into blocks and send each block the raters it needs.

A *query* is ``(subject, via, degree, rating)`` and requests the subject's nearest neighbours among the via's raters.
It is *open* if the via is a hub, or null for an unrestricted search. The candidates for an open query are not the
via's raters, but the co-raters of the subject's own vias and the first members of each hub class.

A via's raters are replicated to every block that needs them, which can total hundreds of times the size of the
ratings. Blocks therefore run in sequential *waves*, and each wave's copies are removed from disk before the next.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.operators.neighbours.index import NeighbourIndex
from tastemill.operators.neighbours.packing import (
    PACKED_SCHEMA,
    pack_lists,
    unpack_lists,
)
from tastemill.operators.ranking import number_rows_within_groups
from tastemill.operators.skew import (
    explode_salts,
    hint_shuffle_hash,
    isolated_lookup,
    salt_count,
    assign_salt,
    lookup,
    group_by_high_cardinality,
)
from tastemill.runtime import (
    held,
    materialize,
    get_parallelism,
    store,
    compute_task_count,
)

LOAD_WORTH_A_BLOCK = 100_000
RATINGS_WORTH_A_TASK = 10_000
MOST_RATINGS_PER_TASK = 2_000_000
# Pieces are hashed into blocks, so block sizes are balanced only if each block gets many pieces.
CHUNKS_PER_SHARE = 8
UNLIMITED = sys.maxsize


class _HubMembers(NamedTuple):
    """Hub raters available to blocks: ``rows`` holds the ``deepest`` lowest ids of each class, salted by ``lane``.

    ``lanes`` is the number of salt buckets that cover every class to a given ``depth``. ``subjects`` is the index's
    subject table plus ``n_met``, an upper bound on how many members of one class share a non-hub via with the subject.
    """

    rows: DataFrame
    lanes: Column
    deepest: int
    subjects: DataFrame


@dataclass(frozen=True)
class BlockPlan:
    """Assignment of query subjects to blocks.

    ``askers`` has one row per query subject, recording whether it ``fits`` in a block, how many ``pieces`` in
    consecutive blocks its queries are split into, and how many members of each hub class it needs (``depth``).
    ``load`` is the total number of ratings that the query subjects need.
    """

    index: NeighbourIndex
    questions: DataFrame
    askers: DataFrame
    members: _HubMembers | None
    load: int
    n_blocks: int
    all_fit: bool

    @classmethod
    def of(cls, index: NeighbourIndex, queries: DataFrame, k: int) -> BlockPlan:
        """Size the blocks from the number of ratings each query subject needs. ``queries`` is read several times."""
        # Blocks are half full on average, leaving a quarter each for one large query subject and for hub members.
        quarter_block = max(1, index.limits.block_ratings // 4)
        # Subjects in a block share their raters, so no block can overflow if all ratings would fit in one.
        limit = (
            quarter_block if index.n_ratings > index.limits.block_ratings else UNLIMITED
        )
        members = _select_hub_members(index, limit) if index.hubs else None

        is_open = f"(via IS NULL OR {index.via_is_hub})"
        n_raters = f"IF({is_open}, 1, coalesce(degree, 1))"
        query_stats = queries.groupBy("subject").agg(
            F.expr(f"sum({n_raters}) AS asked"),
            F.expr(f"max({n_raters}) AS widest"),
            F.expr(f"max({is_open}) AS open"),
        )
        # Every piece needs its subject's full ``reach``, so splitting into pieces smaller than that saves nothing.
        n_pieces = f"ceil(asked / least({quarter_block}, greatest(reach, widest, {quarter_block // CHUNKS_PER_SHARE})))"
        has_hub_rating = " OR ".join(
            f"{name} IS NOT NULL" for name in index.hub_columns
        )
        # From each class, a subject may need k members, plus those it shares other vias with, plus itself.
        depth = (
            f"IF(open AND ({has_hub_rating}), n_met + {k + 1}, 0)" if members else "0"
        )
        subjects = members.subjects if members else index.subjects
        query_subjects = (
            query_stats.join(subjects, "subject", "left")
            .fillna(0, ["reach"])
            .selectExpr(
                "subject",
                "mean",
                "open",
                *index.hub_columns,
                f"int({n_pieces}) AS pieces",
                f"asked + reach * {n_pieces} AS load",
                f"{depth} AS depth",
                f"greatest(reach, widest) <= {limit} AND {depth} <= {members.deepest if members else 0} AS fits",
            )
        )
        query_subjects, stats = store(
            query_subjects,
            load=F.expr("coalesce(sum(IF(fits, load, 0)), 0)"),
            pieces=F.expr("coalesce(max(IF(fits, pieces, 1)), 1)"),
            needs_members=F.expr("max(fits AND depth > 0)"),
            any_wide=F.expr("max(NOT fits)"),
        )
        # Full blocks reduce the number of waves. A search that already fits in one wave runs better with small tasks.
        fits_one_wave = stats["load"] <= index.limits.ratings_per_wave(index.n_ratings)
        load_per_block = (
            max(limit // 2, min(2 * limit, LOAD_WORTH_A_BLOCK))
            if fits_one_wave
            else 2 * limit
        )
        n_blocks = compute_task_count(
            queries.sparkSession, stats["load"], LOAD_WORTH_A_BLOCK, load_per_block
        )
        members = members if stats["needs_members"] else None
        n_blocks = max(n_blocks, stats["pieces"])
        all_fit = not stats["any_wide"]
        return cls(
            index, queries, query_subjects, members, stats["load"], n_blocks, all_fit
        )

    def wide_questions(self) -> DataFrame:
        """Return the queries of subjects that do not fit in a block, which :meth:`run` skips."""
        return lookup(
            self.questions, self.askers.filter("NOT fits"), "subject", "left_semi"
        )

    def run(
        self,
        block_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
        postprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Call ``block_fn`` once per block with that block's query rows and rater lists.

        ``postprocess`` is applied to each wave's results, and only its output is kept.
        """
        fields = ["subject", "rating", "mean", *self.index.hub_columns]
        wave_size = self._blocks_per_wave()

        def run_wave(
            first_block: int, query_rows: DataFrame, rater_lists: DataFrame
        ) -> DataFrame:
            n_blocks = min(wave_size, self.n_blocks - first_block)
            wave_rows = query_rows.withColumn(
                "block", F.col("block") - first_block
            ).filter(f"block >= 0 AND block < {n_blocks}")
            # The join fans out the lists, so set the partition count explicitly instead of relying on input size.
            repartitioned = rater_lists.repartition(
                max(self._list_tasks(), n_blocks), "via", "lane"
            )
            replicated = repartitioned.join(
                self._needs(wave_rows).hint("merge"), ["via", "lane"]
            )
            replicated = replicated.selectExpr(
                "block",
                "via",
                "widths",
                "raters",
                "IF(described, traits, NULL) AS traits",
            )
            query_groups, list_groups = (
                side.toDF(*side.columns)
                .repartitionById(n_blocks, "block")
                .groupBy("block")
                for side in (wave_rows.drop("depth", "open"), replicated)
            )
            cogrouped = query_groups.cogroup(list_groups)
            return postprocess(
                cogrouped.applyInArrow(
                    lambda rows, packed: block_fn(rows, unpack_lists(packed, fields)),
                    schema,
                )
            )

        if self.n_blocks <= wave_size:
            query_rows = materialize(self._asks())
            return run_wave(0, query_rows, self._rater_lists(query_rows, fields))
        with (
            held(lambda: materialize(self._asks())) as query_rows,
            held(
                lambda: materialize(self._rater_lists(query_rows, fields))
            ) as rater_lists,
        ):
            results = [
                materialize(run_wave(start, query_rows, rater_lists))
                for start in range(0, self.n_blocks, wave_size)
            ]
        return reduce(DataFrame.union, results)

    def _blocks_per_wave(self) -> int:
        """Return the wave size as a multiple of the core count, so no core is idle at the end of a wave."""
        limits = self.index.limits
        n_cores = get_parallelism(self.askers.sparkSession)
        load_per_block = max(1, min(self.load // self.n_blocks, self.index.n_ratings))
        return (
            max(
                1,
                limits.ratings_per_wave(self.index.n_ratings)
                // load_per_block
                // n_cores,
            )
            * n_cores
        )

    def _asks(self) -> DataFrame:
        """Return each block's queries, flagged ``asked``, along with its subjects' own non-hub ratings."""
        non_hub_ratings = self.index.ratings.filter(
            f"NOT {self.index.via_is_hub}"
        ).selectExpr("*", "false AS asked")
        rows = self.questions.selectExpr("*", "true AS asked").unionByName(
            non_hub_ratings
        )
        # A query goes to one of its subject's pieces, while the subject's own ratings are replicated to all of them.
        piece_ids = "IF(asked, array(int(pmod(xxhash64(via), pieces))), sequence(0, pieces - 1))"
        block_expr = f"int((pmod(xxhash64(subject), {self.n_blocks}) + piece) % {self.n_blocks}) AS block"
        return (
            lookup(rows, self.askers.filter("fits"), "subject")
            .withColumn("piece", F.expr(f"explode({piece_ids})"))
            .selectExpr(
                block_expr,
                *rows.columns,
                "mean",
                "depth",
                "open",
                *self.index.hub_columns,
            )
        )

    def _rater_lists(self, query_rows: DataFrame, fields: list[str]) -> DataFrame:
        """Pack the raters of each ``(via, lane)`` into one row that is cheap to replicate. See :mod:`.packing`."""
        # A small search needs few of the vias, so filter out the rest before the shuffle.
        raters = self.index.raters(
            self._with_lists(query_rows) if self.load < self.index.n_ratings else None
        )
        if self.members:
            # Send hub members as raters of the first hub. No query looks up that list; it only makes them
            # available to the block.
            members = self.members.rows.withColumns(
                {"via": self._first_hub(), "rating": F.col("hub_0")}
            )
            raters = raters.union(members.select(*raters.columns))
        grouped = raters.repartition(self._list_tasks(), "via", "lane").groupBy(
            "via", "lane"
        )
        rater_lists = grouped.agg(F.collect_list(F.struct(*fields)).alias("raters"))
        return rater_lists.mapInArrow(pack_lists, PACKED_SCHEMA)

    def _needs(self, query_rows: DataFrame) -> DataFrame:
        """Return ``(block, via, lane)`` for each list a block requires, flagged ``described`` if it may hold candidates."""
        required = self.index.with_lanes(self._with_lists(query_rows))
        required = required.selectExpr(
            "block", "via", "lanes", "asked OR open AS described"
        )
        if self.members:
            hub_queries = query_rows.filter("asked AND depth > 0")
            required = required.union(
                hub_queries.select(
                    "block", self._first_hub(), self.members.lanes, F.lit(True)
                )
            )
        required = required.groupBy("block", "via").agg(
            F.expr("max(lanes) AS lanes"), F.expr("max(described) AS described")
        )
        return required.select(
            "block", "via", "described", explode_salts(F.col("lanes")).alias("lane")
        )

    def _with_lists(self, query_rows: DataFrame) -> DataFrame:
        return query_rows.filter(f"degree IS NOT NULL AND NOT {self.index.via_is_hub}")

    def _first_hub(self) -> Column:
        return F.lit(next(iter(self.index.hubs))).cast("bigint")

    def _list_tasks(self) -> int:
        return compute_task_count(
            self.askers.sparkSession,
            self.index.n_ratings,
            RATINGS_WORTH_A_TASK,
            MOST_RATINGS_PER_TASK,
        )


def _select_hub_members(index: NeighbourIndex, limit: int) -> _HubMembers:
    """Select all hub raters if they fit in a block, and otherwise the lowest ids of each class."""
    members = index.subjects.dropna("all", subset=index.hub_columns)
    max_members = sum(index.hubs.values())
    if max_members <= limit:
        n_salts = salt_count(str(max_members), index.limits.raters_per_lane)
        salted = members.withColumn("lane", assign_salt(n_salts, "subject"))
        return _HubMembers(
            salted,
            n_salts,
            UNLIMITED,
            index.subjects.withColumn("n_met", F.col("reach")),
        )

    members, classes = number_rows_within_groups(
        members, index.hub_columns, ["subject"], "nth"
    )
    n_classes = classes.count()
    max_depth = limit // n_classes
    depth_per_salt = max(1, index.limits.raters_per_lane // n_classes)
    members = members.filter(f"nth < {max_depth}").withColumn(
        "lane", F.expr(f"int(nth div {depth_per_salt})")
    )

    # On each via, a subject's co-raters from any one class are bounded by that via's largest per-class count.
    non_hub_ratings = index.ratings.filter(f"NOT {index.via_is_hub}")
    class_counts = (
        lookup(non_hub_ratings, hint_shuffle_hash(members, limit), "subject")
        .groupBy("via", *index.hub_columns)
        .count()
    )
    via_bounds = class_counts.groupBy("via").agg(F.expr("max(count) AS most"))
    ratings_with_bounds = isolated_lookup(
        non_hub_ratings, hint_shuffle_hash(via_bounds, index.n_vias), "via"
    )
    subject_bounds = group_by_high_cardinality(
        ratings_with_bounds, ["subject"], index.n_ratings
    ).agg(F.expr("sum(most) AS n_met"))
    subjects = index.subjects.join(subject_bounds, "subject", "left").fillna(
        0, ["n_met"]
    )
    return _HubMembers(
        members, salt_count("depth", depth_per_salt), max_depth, subjects
    )
