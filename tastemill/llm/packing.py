"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

Best-fit decreasing bin packing runs globally over the corpus, not per partition. Spark counts and ranks the chunks by
length; only the length histogram, which has at most ``capacity`` rows, is passed to the segment tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.best_fit import Run, best_fit_decreasing
from tastemill.llm.frames import arrow_batch_udf, unique_column_name, text_or_empty
from tastemill.llm.tokens import ID_BYTES, Encoder
from tastemill.llm.words import (
    lengths_to_offsets,
    group_into_lists,
    concat_ranges,
    to_struct_array,
)
from tastemill.operators.ranking import number_rows
from tastemill.runtime import materialize, small_frame

CAPACITY = 2048
PIECES_TYPE = (
    "array<struct<piece: int, start: bigint, length: bigint, token_ids: binary>>"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Run :func:`chunk_documents`, then add each chunk's ``sequence_id`` and ``offset`` via :func:`assign_sequences`."""
    chunks_df = chunk_documents(
        docs, tokenizer_path, capacity, end_id, id_column, text_column
    )
    return assign_sequences(chunks_df, capacity, [id_column, "piece"])


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split into chunks of at most ``capacity`` tokens, shortest first.

    Returns one row per chunk: the id, zero-based index ``piece``, token offset ``start``, ``length``, and ``token_ids``
    as little-endian uint32 values. A null or empty text yields only ``end_id``. Null ids are passed through and
    duplicate rows are chunked independently. The tokenizer file is only needed on the driver.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def chunk_batch(texts: pa.Array) -> pa.Array:
        # Workers reuse broadcast values across tasks, so caching the encoder here builds it once per worker.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        return _chunk_token_ids(
            *tokenizer_broadcast.value["encoder"].encode(texts), capacity, end_id
        )

    chunks = arrow_batch_udf(docs.sparkSession, chunk_batch, PIECES_TYPE)(
        text_or_empty(text_column)
    )
    return docs.select(id_column, F.inline(chunks))


def assign_sequences(
    chunks_df: DataFrame, capacity: int = CAPACITY, ties: Sequence[str] = ()
) -> DataFrame:
    """Bin-pack rows by ``length``, adding or replacing the zero-based ``sequence_id`` and the ``offset`` within it.

    The ``ties`` columns order chunks of equal length. Ranking is spread over multiple tasks even when lengths are
    heavily skewed. Raises if a length is null, non-positive or greater than ``capacity``.
    """
    chunks_df = chunks_df.drop("sequence_id", "offset")
    key_column = unique_column_name(chunks_df, "key")
    keyed_df = materialize(
        chunks_df.withColumn(key_column, F.monotonically_increasing_id())
    )
    plan = best_fit_decreasing(
        dict(keyed_df.groupBy("length").count().collect()), capacity
    )
    runs_df = small_frame(
        chunks_df.sparkSession,
        plan,
        ", ".join(f"{name} bigint" for name in Run._fields),
    )

    sort_keys_df = keyed_df.select("length", F.struct(*ties, key_column).alias("tie"))
    ranked_df = number_rows(
        sort_keys_df, [F.desc("length"), "tie"], "rank", start=0
    ).rows
    assignments_df = (
        ranked_df.join(F.broadcast(runs_df), "length")
        .filter("rank >= first_rank AND rank < first_rank + n_pieces")
        .selectExpr(
            f"tie.{key_column}",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )
    return keyed_df.join(assignments_df, key_column).drop(key_column)


def assemble_sequences(packed_df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per sequence: ``n_tokens``, concatenated ``token_ids``, and ordered document ids and offsets."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", F.col(id_column).alias("id"), "token_ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    return sequences_df.selectExpr(
        "sequence_id",
        "n_tokens",
        "aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.token_ids)) AS token_ids",
        "pieces.id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _chunk_token_ids(
    ids: np.ndarray, text_offsets: np.ndarray, capacity: int, end_id: int
) -> pa.Array:
    n_texts = len(text_offsets) - 1
    n_tokens = np.diff(text_offsets) + 1
    n_chunks = -(-n_tokens // capacity)
    row_ids = np.repeat(np.arange(n_texts), n_chunks)
    chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    ends = n_tokens[row_ids] - (n_chunks[row_ids] - 1 - chunk_indices) * capacity
    lengths = np.minimum(ends, capacity)
    ids_with_eos = np.insert(ids, text_offsets[1:], end_id).astype("<u4", copy=False)
    byte_offsets = (lengths_to_offsets(lengths) * ID_BYTES).astype(np.int32)
    token_ids = pa.Array.from_buffers(
        pa.binary(),
        len(chunk_indices),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids_with_eos)],
    )
    chunks = to_struct_array(
        piece=chunk_indices.astype(np.int32),
        start=ends - lengths,
        length=lengths,
        token_ids=token_ids,
    )
    return group_into_lists(chunks, row_ids, n_texts)
