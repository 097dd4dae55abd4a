"""Message passing between a model's data blocks and its parameter shards.

The topic model alternates two grouped steps. Each data *block* computes partial sums per id, and each *shard* of ids
aggregates them and returns updated parameters. An id has one partial sum per block, however often it occurs.
Everything sent from one block to one shard, or back, is serialized into a single message row (a *parcel*). The factor
model sends its messages directly between blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

MESSAGE_SCHEMA = "block int, shard int, ids binary, numbers binary"


class MessagePayload(NamedTuple):
    """One row of ``numbers`` per entry in ``ids``, with each row's source or destination block."""

    blocks: np.ndarray
    ids: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, messages: pa.Table) -> MessagePayload:
        id_buffers, value_buffers = (
            messages[name].to_pylist() for name in ("ids", "numbers")
        )
        blocks = np.repeat(
            messages["block"].to_numpy(), [len(buffer) // 8 for buffer in id_buffers]
        )
        values = np.frombuffer(b"".join(value_buffers))
        return cls(
            blocks,
            np.frombuffer(b"".join(id_buffers), np.int64),
            values.reshape(len(blocks), len(values) // len(blocks)),
        )

    @classmethod
    def of_block(
        cls, block: pa.Table, ids: np.ndarray, values: np.ndarray
    ) -> MessagePayload:
        return cls(np.full(len(ids), block["block"][0].as_py()), ids, values)

    def in_id_order(self) -> np.ndarray:
        return self.numbers[np.argsort(self.ids)]

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct ids in ascending order and the sum of each id's rows, accumulated in block order."""
        order = np.lexsort((self.blocks, self.ids))
        ids, starts = np.unique(self.ids[order], return_index=True)
        return ids, np.add.reduceat(self.numbers[order], starts)

    def parcels(self, n_shards: int) -> pa.Table:
        routing_keys = self.blocks.astype(np.int64) * n_shards + (
            pd.util.hash_array(self.ids) % n_shards
        ).astype(np.int64)
        order = np.argsort(routing_keys, kind="stable")
        routing_keys, starts = np.unique(routing_keys[order], return_index=True)
        groups = [order[start:stop] for start, stop in pairwise([*starts, len(order)])]
        blocks, shards = (
            part.astype(np.int32) for part in np.divmod(routing_keys, n_shards)
        )
        binary_columns = (
            [column[group].tobytes() for group in groups]
            for column in (self.ids, self.numbers)
        )
        return pa.table(
            [blocks, shards, *binary_columns], ["block", "shard", "ids", "numbers"]
        )


def packed(array: np.ndarray) -> pa.Array:
    """Wrap the array's bytes in a single-row binary column without copying."""
    data = pa.py_buffer(array.ravel().view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), 1, [None, pa.py_buffer(np.array([0, data.size], np.int32)), data]
    )


def decode_array(
    row: pa.Table, column: str, data_type: type = np.float64
) -> np.ndarray:
    """Decode an array from a binary column of a single-row table."""
    return np.frombuffer(row[column][0].as_buffer(), data_type)


def compress_array(values: np.ndarray) -> bytes:
    """Losslessly compress an array of 8-byte values.

    Spark's codecs rely on repeated sequences, which doubles lack. Their sign and exponent bytes vary little, however,
    so the values are split into eight byte planes and each plane is compressed separately.
    """
    planes = values.ravel().view(np.uint8).reshape(-1, 8).T
    frames = (pa.compress(plane.tobytes(), "zstd") for plane in planes)
    return b"".join([values.size.to_bytes(8, "little"), *frames])


def decompress_array(
    row: pa.Table, column: str, data_type: type = np.float64
) -> np.ndarray:
    """Decompress the output of :func:`compress_array` from a column of a single-row table."""
    data = row[column][0].as_buffer()
    planes = pa.decompress(data[8:], 8 * int.from_bytes(data[:8], "little"), "zstd")
    return (
        np.column_stack(np.frombuffer(planes, np.uint8).reshape(8, -1))
        .ravel()
        .view(data_type)
    )


def delta_encode(values: np.ndarray) -> bytes:
    """Delta-encode ascending integers and compress the small deltas with :func:`compress_array`."""
    return compress_array(np.diff(values, prepend=0))


def delta_decode(row: pa.Table, column: str) -> np.ndarray:
    """Decode the output of :func:`delta_encode` from a column of a single-row table."""
    return decompress_array(row, column, np.int64).cumsum()


def apply_per_group(
    key: str,
    n_groups: int | None,
    func: Callable[..., pa.Table],
    schema: str,
    *dfs: DataFrame,
) -> DataFrame:
    """Apply ``func`` to one or two DataFrames grouped by the zero-based ``key``, with one task per group.

    If ``n_groups`` is None, the inputs must already be partitioned by the key and are not repartitioned.
    """
    aliased_dfs = (df.toDF(*df.columns) for df in dfs)
    grouped = [
        (df.repartitionById(n_groups, key) if n_groups else df).groupBy(key)
        for df in aliased_dfs
    ]
    if len(grouped) == 1:
        return grouped[0].applyInArrow(lambda table: func(table), schema)
    return (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(lambda left, right: func(left, right), schema)
    )
