"""Blocked alternating least squares (ALS) that learns biases and factors jointly.

An id's *terms* are its bias followed by its factors. With the other side held fixed, they solve a ridge regression:
the features are 1 and the other id's factors, and the target is the rating minus the mean and the other id's bias.

The ratings are range-partitioned by id into blocks, once per side. In each step, every block solves for its ids and
sends each block of the other side one message with the terms that block needs. Only a block's boundary ids
(``edges``), its first and last, can also have ratings in other blocks. For those it sends partial sums of the normal
equations (``shares``), which the receiver aggregates. A hot id simply spans several blocks, so every id is solved
exactly.

Each block is stored in its own bucket and read without a shuffle, so a step shuffles only the messages. Terms and id
lists are compressed losslessly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.operators.parcels import (
    MessagePayload,
    compress_array,
    delta_encode,
    decompress_array,
    delta_decode,
    packed,
    apply_per_group,
    decode_array,
)
from tastemill.runtime import (
    concurrently,
    freeing_shuffles,
    held,
    materialize,
    create_scratch_folder,
    store,
    compute_task_count,
)
from tastemill.sources.buckets import BucketSpec

KIND_KEYS = {"user": "user_id", "title": "anime_id"}
OTHER_KIND = {"user": "title", "title": "user"}

MIN_RATINGS_PER_BLOCK = 100_000
# Limit on a block's rating count times the values its task may hold in memory per rating.
MAX_VALUES_PER_BLOCK = 40_000_000
# Solve ids in batches to keep the working arrays small.
RATINGS_PER_BATCH = 16_384
# A plan's shuffled messages stay on disk until it materializes the title terms, so large models get shorter plans.
ITERATIONS_PER_PLAN = 4
MOST_NUMBERS_PER_PLAN = 100_000_000
INIT_SCALE = 0.1

_ARRAY_COLUMNS = ["ids", "starts", "other_ids", "others", "ratings"]
_BLOCK_SCHEMA = f"block int, first_id bigint, last_id bigint, {', '.join(f'{name} binary' for name in _ARRAY_COLUMNS)}"
_ROUTING_SCHEMA = "block int, asker int, wanted binary"
_SIDE_SCHEMA = f"{_BLOCK_SCHEMA}, asker int, wanted binary"
_MESSAGE_SCHEMA = "block int, sender int, ids binary, numbers binary, terms binary"
_TERMS_SCHEMA = "id bigint, n_ratings bigint, bias double, factors array<double>"
_TABLE_SCHEMA = f"{_TERMS_SCHEMA}, block int, share binary"


class _SideBlocks(NamedTuple):
    """One side's rating ``blocks`` and its routing table (``needs``) of the ids the other side requests from each."""

    rows: DataFrame

    @property
    def blocks(self) -> DataFrame:
        return self.rows.where("asker IS NULL")

    @property
    def needs(self) -> DataFrame:
        return self.rows.where("asker IS NOT NULL").select("block", "asker", "wanted")


@dataclass(frozen=True)
class RatingBlocks:
    """Ratings partitioned into blocks for training. Reusable by any model up to the factor count it was sized for."""

    sides: Mapping[str, _SideBlocks]
    buckets: BucketSpec
    n_ratings: int
    global_mean: float

    @classmethod
    def of(cls, ratings: DataFrame, max_factors: int) -> RatingBlocks:
        """From ``(user_id, anime_id, rating)``, which is read once. Any further columns help to spread a hot pair."""
        typed = ratings.selectExpr(
            "bigint(user_id)", "bigint(anime_id)", "double(rating)", "hash(*)"
        ).dropna()
        spark = ratings.sparkSession
        renamed = typed.toDF(*KIND_KEYS, "rating", "tie")
        max_ratings = max(1, MAX_VALUES_PER_BLOCK // _values_per_rating(max_factors))
        folder = create_scratch_folder(spark)

        def write_blocks(kind: str) -> list[list[int]]:
            keyed = rows.withColumnsRenamed({kind: "id", OTHER_KIND[kind]: "other"})
            partitioned = keyed.repartitionByRange(n_blocks, "id", "other", "tie").drop(
                "tie"
            )
            blocks = partitioned.withColumn(
                "block", labels[F.spark_partition_id()]
            ).mapInArrow(_pack_rating_block, _BLOCK_SCHEMA)
            id_ranges = F.expr("collect_set(array(block, first_id, last_id))")
            return buckets.write(blocks, f"{folder}/{kind}", ranges=id_ranges)["ranges"]

        def append_routes(kind: str) -> _SideBlocks:
            routes = requesters[OTHER_KIND[kind]].mapInArrow(
                partial(_needs, ranges=block_ranges[kind]), _ROUTING_SCHEMA
            )
            buckets.append(routes, f"{folder}/{kind}")
            return _SideBlocks(
                buckets.read(
                    spark, f"{folder}/{kind}", StructType.fromDDL(_SIDE_SCHEMA)
                )
            )

        with freeing_shuffles(spark):
            with held(
                lambda: store(renamed, mean=F.expr("coalesce(avg(rating), 0D)"))
            ) as (rows, metrics):
                n_blocks = compute_task_count(
                    spark, metrics["n_rows"], MIN_RATINGS_PER_BLOCK, max_ratings
                )
                # Spark treats a single bucket as no bucketing at all.
                buckets = BucketSpec("block", max(2, n_blocks))
                labels = F.lit(buckets.labels(spark))
                block_ranges = dict(
                    zip(
                        KIND_KEYS,
                        concurrently(spark, write_blocks, KIND_KEYS),
                        strict=True,
                    )
                )
            # List the files in both folders now, before the routing rows are appended.
            reader = spark.read.schema("block int, other_ids binary")
            requesters = {
                kind: reader.parquet(f"{folder}/{kind}") for kind in KIND_KEYS
            }
            sides = dict(
                zip(
                    KIND_KEYS,
                    concurrently(spark, append_routes, KIND_KEYS),
                    strict=True,
                )
            )
        return cls(sides, buckets, metrics["n_rows"], metrics["mean"])

    def factorise(
        self, n_factors: int, regularisation: float, n_iterations: int, seed: int
    ) -> DataFrame:
        """Run ALS and return the materialized ``(kind, id, n_ratings, global_mean, bias, factors)``.

        Each iteration solves for titles, then users.
        """
        if n_iterations < 1:
            raise ValueError("a factor model needs at least one iteration")
        solver = _BlockSolver(self.global_mean, n_factors, regularisation, seed)
        compute_messages = partial(self._in_blocks, solver.answers, _MESSAGE_SCHEMA)
        compute_terms = partial(self._in_blocks, solver.table, _TABLE_SCHEMA)
        users, titles = (self.sides[kind].rows for kind in KIND_KEYS)
        max_shuffled_values = max(1, 2 * self.n_ratings * (n_factors + 1))
        checkpoint_interval = max(
            1, min(ITERATIONS_PER_PLAN, MOST_NUMBERS_PER_PLAN // max_shuffled_values)
        )

        title_inputs = [titles]
        for iteration in range(1, n_iterations + 1):
            if iteration % checkpoint_interval and iteration < n_iterations:
                messages = compute_messages(*title_inputs)
            else:
                title_terms = materialize(compute_terms(*title_inputs))
                messages = self._in_blocks(
                    solver.stored_answers,
                    _MESSAGE_SCHEMA,
                    self.sides["title"].needs,
                    title_terms,
                )
            title_inputs = [titles, compute_messages(users, messages)]
        user_terms = materialize(compute_terms(users, messages))
        solved = user_terms.withColumn("kind", F.lit("user")).union(
            title_terms.withColumn("kind", F.lit("title"))
        )

        partial_sums = solved.where("share IS NOT NULL").groupBy("kind", "id")
        boundary_terms = materialize(
            partial_sums.applyInArrow(
                lambda rows: solver.edge(rows), f"{_TERMS_SCHEMA}, kind string"
            )
        )
        terms = (
            solved.where("share IS NULL")
            .select(*boundary_terms.columns)
            .union(boundary_terms)
        )
        return terms.select(
            "kind",
            "id",
            "n_ratings",
            F.lit(self.global_mean).alias("global_mean"),
            "bias",
            "factors",
        )

    def _in_blocks(
        self,
        func: Callable[..., pa.Table],
        schema: str,
        side: DataFrame,
        *inputs: DataFrame,
    ) -> DataFrame:
        return apply_per_group(
            "block", None, func, schema, side, *map(self.buckets.spread, inputs)
        )


class _RegressionInputs(NamedTuple):
    """A block's mean-centred ratings. ``others`` maps each to the row of ``theirs`` with its other id's terms."""

    theirs: np.ndarray
    others: np.ndarray
    deviations: np.ndarray

    def at(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a design matrix and a target column for each row of rating ``indices``."""
        features = self.theirs.take(self.others[indices], axis=0)
        targets = self.deviations[indices] - features[:, :, 0]
        features[:, :, 0] = 1
        return features, targets[:, :, None]

    def equations(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Build the normal equations for ``size`` ratings from each start. The last column is the right-hand side."""
        sums = 0
        for offset in range(0, size, RATINGS_PER_BATCH):
            features, targets = self.at(
                starts[:, None]
                + np.arange(offset, min(offset + RATINGS_PER_BATCH, size))
            )
            sums = sums + features.mT @ np.concatenate([features, targets], axis=2)
        return sums


class _BlockSolution(NamedTuple):
    """The ``terms`` of a block's interior ``ids``, and partial sums (``shares``) for its boundary ids (``edges``)."""

    block: int
    ids: np.ndarray
    n_ratings: np.ndarray
    terms: np.ndarray
    edges: np.ndarray
    shares: np.ndarray

    def parcels(self, routes: pa.Table) -> pa.Table:
        """Build one message per requesting block.

        Each holds the boundary ids in ``ids``, their partial sums in ``numbers``, and the requested ``terms``.
        """
        messages = []
        for route in _iter_row_slices(routes):
            terms = self.terms.take(
                np.searchsorted(self.ids, delta_decode(route, "wanted")), axis=0
            )
            payload = (
                packed(self.edges),
                packed(self.shares),
                pa.array([compress_array(terms)]),
            )
            columns = [route["asker"], pa.array([self.block], pa.int32()), *payload]
            messages.append(
                pa.table(columns, ["block", "sender", "ids", "numbers", "terms"])
            )
        return pa.concat_tables(messages)


class _BlockSolver(NamedTuple):
    """Per-block ALS solver that runs on the executors."""

    global_mean: float
    n_factors: int
    regularisation: float
    seed: int

    def answers(self, side: pa.Table, messages: pa.Table | None = None) -> pa.Table:
        """Solve for the block's ids and return its messages to the other side."""
        return self._solve(side, messages).parcels(
            side.select(["asker", "wanted"]).drop_null()
        )

    def table(self, side: pa.Table, messages: pa.Table | None = None) -> pa.Table:
        """Solve the block and return one row per id. Boundary ids have partial sums (``share``) instead of terms."""
        block, ids, n_ratings, terms, boundary_ids, partial_sums = self._solve(
            side, messages
        )
        boundary = pa.table(
            {"id": boundary_ids, "share": list(map(bytes, partial_sums))}
        )
        rows = pa.concat_tables(
            [_build_terms_table(ids, n_ratings, terms), boundary],
            promote_options="default",
        )
        return rows.add_column(
            rows.num_columns - 1, "block", pa.array(np.full(len(rows), block, np.int32))
        )

    def stored_answers(self, routes: pa.Table, table: pa.Table) -> pa.Table:
        """Build the same messages as :meth:`answers` from a block's materialized :meth:`table` output."""
        table = table.sort_by("id")
        interior = table.filter(table["share"].is_null())
        boundary = table.filter(table["share"].is_valid())
        ids, n_ratings, biases = (
            interior[name].to_numpy() for name in ("id", "n_ratings", "bias")
        )
        factors = (
            interior["factors"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(ids), self.n_factors)
        )
        terms = np.column_stack([biases, factors])
        partial_sums = np.frombuffer(b"".join(boundary["share"].to_pylist()))
        return _BlockSolution(
            table["block"][0].as_py(),
            ids,
            n_ratings,
            terms,
            boundary["id"].to_numpy(),
            partial_sums,
        ).parcels(routes)

    def edge(self, partial_sums: pa.Table) -> pa.Table:
        """Solve for one boundary id by summing its partial normal equations across blocks."""
        sums = sum(
            decode_array(row, "share")
            for row in _iter_row_slices(partial_sums.sort_by("block"))
        )
        terms = self._ridge(sums.reshape(1, self.n_factors + 1, -1))
        return _build_terms_table(
            partial_sums["id"].to_numpy()[:1], sums[:1], terms
        ).append_column("kind", partial_sums["kind"][:1])

    def _solve(self, side: pa.Table, messages: pa.Table | None) -> _BlockSolution:
        block = side.slice(side["asker"].to_pylist().index(None), 1)
        ids, starts, other_ids = (
            delta_decode(block, name) for name in ("ids", "starts", "other_ids")
        )
        other_terms = (
            self._start(other_ids)
            if messages is None
            else self._received(other_ids, messages)
        )
        inputs = _RegressionInputs(
            other_terms,
            decode_array(block, "others", np.int32),
            decode_array(block, "ratings") - self.global_mean,
        )
        sizes = np.diff(starts, append=len(inputs.others))
        terms = np.empty((len(ids), self.n_factors + 1))

        # Group ids by rating count so their matrices can be stacked and solved together.
        by_size = 1 + np.argsort(sizes[1:-1], kind="stable")
        for first, stop in pairwise(
            np.flatnonzero(np.diff(sizes[by_size], prepend=0, append=0))
        ):
            size = sizes[by_size[first]]
            batch_size = max(1, RATINGS_PER_BATCH // size)
            for batch_idx in np.split(
                by_size[first:stop], range(batch_size, stop - first, batch_size)
            ):
                terms[batch_idx] = self._fit(inputs, starts[batch_idx], size)

        boundary_idx = np.unique([0, len(ids) - 1])
        partial_sums = np.concatenate(
            [inputs.equations(starts[[i]], sizes[i]) for i in boundary_idx]
        )
        return _BlockSolution(
            block["block"][0].as_py(),
            ids[1:-1],
            sizes[1:-1],
            terms[1:-1],
            ids[boundary_idx],
            partial_sums,
        )

    def _fit(
        self, inputs: _RegressionInputs, starts: np.ndarray, size: int
    ) -> np.ndarray:
        if size > self.n_factors:
            return self._ridge(inputs.equations(starts, size))
        # With fewer ratings than terms, the dual form gives the same solution from a smaller matrix.
        features, targets = inputs.at(starts[:, None] + np.arange(size))
        kernel = features @ features.mT.copy() + self._penalty * size * np.eye(size)
        return (np.linalg.solve(kernel, targets).mT @ features)[:, 0]

    def _ridge(self, equations: np.ndarray) -> np.ndarray:
        # The first feature is the constant 1, so the top-left entry is the number of ratings.
        penalty = self._penalty * equations[:, :1, :1] * np.eye(self.n_factors + 1)
        return np.linalg.solve(equations[:, :, :-1] + penalty, equations[:, :, -1:])[
            :, :, 0
        ]

    @property
    def _penalty(self) -> float:
        """The regularisation, kept positive because the system is otherwise singular with fewer ratings than terms."""
        return max(self.regularisation, 1e-9)

    def _received(self, ids: np.ndarray, messages: pa.Table) -> np.ndarray:
        """Assemble the terms of the ascending ``ids`` from incoming messages.

        A message's terms belong to the ids that follow the sending block's first id.
        """
        width = self.n_factors + 1
        terms = np.empty((len(ids), width))
        for message in _iter_row_slices(messages):
            received_terms = decompress_array(message, "terms").reshape(-1, width)
            idx = np.searchsorted(
                ids, decode_array(message, "ids", np.int64)[0], "right"
            )
            terms[idx : idx + len(received_terms)] = received_terms
        boundary_ids, sums = MessagePayload.of(
            messages.drop_columns("terms").sort_by("sender")
        ).sums()
        idx = np.searchsorted(ids, boundary_ids)
        is_needed = ids.take(idx, mode="clip") == boundary_ids
        terms[idx[is_needed]] = self._ridge(
            sums[is_needed].reshape(-1, width, width + 1)
        )
        return terms

    def _start(self, ids: np.ndarray) -> np.ndarray:
        """Initialize terms with zero bias and small factors hashed from the id and seed, so all blocks agree."""
        factor_seeds = pd.util.hash_array(
            np.arange(self.n_factors) + (self.seed % 2**31 << 32)
        )
        hashes = pd.util.hash_array(ids)
        terms = np.zeros((len(ids), self.n_factors + 1))
        for column, factor_seed in enumerate(factor_seeds, 1):
            terms[:, column] = INIT_SCALE * (
                pd.util.hash_array(hashes ^ factor_seed) / 2**63 - 1
            )
        return terms


def _pack_rating_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition's ratings into one row, sorted by id, with each other id as an index into ``other_ids``."""
    if non_empty := [batch for batch in batches if len(batch)]:
        rows = pa.Table.from_batches(non_empty).sort_by(
            [(name, "ascending") for name in ("id", "other", "rating")]
        )
        ids, starts = np.unique(rows["id"], return_index=True)
        other_ids, other_indices = np.unique(rows["other"], return_inverse=True)
        delta_encoded = (
            pa.array([delta_encode(array)]) for array in (ids, starts, other_ids)
        )
        per_rating = map(
            packed, (other_indices.astype(np.int32), rows["rating"].to_numpy())
        )
        columns = [
            non_empty[0]["block"][:1],
            ids[:1],
            ids[-1:],
            *delta_encoded,
            *per_rating,
        ]
        yield pa.record_batch(
            columns, ["block", "first_id", "last_id", *_ARRAY_COLUMNS]
        )


def _needs(
    batches: Iterator[pa.RecordBatch], ranges: Sequence[Sequence[int]]
) -> Iterator[pa.RecordBatch]:
    """Yield a routing row for each ``(block, first id, last id)`` range that contains any of a block's other ids.

    The requested ids exclude the range's boundary ids.
    """
    schema = pa.schema(
        {"block": pa.int32(), "asker": pa.int32(), "wanted": pa.binary()}
    )
    for requester in (row for batch in batches for row in _iter_row_slices(batch)):
        ids = delta_decode(requester, "other_ids")
        routes = []
        for block, first, last in ranges:
            if len(
                ids_in_range := ids[
                    np.searchsorted(ids, first) : np.searchsorted(ids, last, "right")
                ]
            ):
                requested_ids = delta_encode(
                    ids_in_range[(ids_in_range != first) & (ids_in_range != last)]
                )
                routes.append(
                    {
                        "block": block,
                        "asker": requester["block"][0].as_py(),
                        "wanted": requested_ids,
                    }
                )
        yield pa.RecordBatch.from_pylist(routes, schema)


def _iter_row_slices(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[pa.Table | pa.RecordBatch]:
    return (rows.slice(row, 1) for row in range(len(rows)))


def _build_terms_table(
    ids: np.ndarray, n_ratings: np.ndarray, terms: np.ndarray
) -> pa.Table:
    offsets = np.arange(len(ids) + 1, dtype=np.int32) * (terms.shape[1] - 1)
    factors = pa.ListArray.from_arrays(offsets, terms[:, 1:].ravel())
    return pa.table(
        {
            "id": ids,
            "n_ratings": n_ratings.astype(np.int64),
            "bias": terms[:, 0],
            "factors": factors,
        }
    )


def _values_per_rating(n_factors: int) -> int:
    """Estimate values per rating: received and working copies of the other id's terms, plus block array entries."""
    return 2 * (n_factors + 1) + 7
