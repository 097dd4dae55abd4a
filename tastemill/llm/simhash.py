"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and covering LSH (Pagh, 2016).

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, each bucket emits a spanning
forest instead of all pairs, and oversized buckets are split with finer masks, so no match within the radius is lost.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import partial
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.components import component_roots
from tastemill.llm.frames import (
    arrow_batch_udf,
    unique_column_name,
    row_key,
    text_or_empty,
)
from tastemill.llm.words import NOT_SPACE, concat_ranges, split_words, to_utf8_buffer
from tastemill.operators.skew import isolated_lookup, lookup
from tastemill.runtime import materialize, small_frame

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
RADIUS = 4
MAX_BUCKET_SIZE = 8192
# Buckets are hashed into cells for counting. This is the average cell size as a fraction of the maximum bucket size.
EXPECTED_CELL_LOAD = 0.25


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, 64-bit ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints within Hamming distance ``radius`` are linked. A fingerprint bit is set if it is set in more than half
    of the XXH64 hashes of the text's shingles, including repeats, with A-Z lowercased and words split on ASCII
    whitespace. A text with fewer than ``shingle_words`` words is a single shingle. Null and blank texts have
    fingerprint zero and are linked normally. Duplicate rows are preserved. Null ids are also linked normally, but
    ``component_id`` is null only if every id in the component is null.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    fingerprint_udf = arrow_batch_udf(
        docs.sparkSession,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "bigint",
    )
    doc_fingerprints = materialize(
        docs.select(
            F.col(id_column).alias("id"),
            fingerprint_udf(text_or_empty(text_column)).alias("fingerprint"),
        )
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    )
    roots = component_roots(
        near_duplicate_links(distinct_fingerprints, radius)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    components = isolated_lookup(with_roots, component_ids, "root").select(
        "fingerprint", "component_id"
    )
    return lookup(doc_fingerprints, components, "fingerprint").select(
        F.col("id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, with nulls ordered last. Exact duplicates are reduced to one row.
    """
    key_column = unique_column_name(docs, "key")
    keyed_docs = docs.withColumn(key_column, row_key(id_column, text_column))
    groups = near_duplicate_groups(
        keyed_docs, shingle_words, radius, key_column, text_column
    )
    keys_to_keep = groups.select(F.col("component_id").alias(key_column)).distinct()
    # Matching the join key types exactly, including nullability, lets the join reuse the preceding shuffle.
    keyed_docs = keyed_docs.withColumn(
        key_column, F.col(key_column).cast(keys_to_keep.schema[key_column].dataType)
    )
    return (
        keyed_docs.dropDuplicates([key_column])
        .join(keys_to_keep, key_column, "left_semi")
        .drop(key_column)
    )


def near_duplicate_links(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``(high, low)`` edges that connect distinct fingerprints as linking all pairs within ``radius`` would.

    Buckets larger than ``max_bucket_size`` are split with covering masks over the bits where members can still differ.
    Up to radius 4, this leaves at most 16 free bits, so no task holds a bucket of more than 65,536 values.
    """
    masks = covering_masks(-1, radius)
    refinements = [
        (mask, [mask | submask for submask in covering_masks(~mask, radius)])
        for mask in masks
    ]
    refined_masks = small_frame(
        fingerprints.sparkSession, refinements, "mask bigint, finer array<bigint>"
    )
    bucket_key = F.expr("fingerprint & mask")

    entries = fingerprints.select(
        "fingerprint", F.explode(F.lit(masks).cast("array<bigint>")).alias("mask")
    )
    # Nearly all buckets hold one value, so counting per bucket would shuffle every entry. Grouping buckets into cells
    # allows map-side aggregation. An oversized bucket always makes its cell oversized, and splitting the other buckets
    # in that cell loses no matches.
    n_cells = 1 + int(fingerprints.count() / (EXPECTED_CELL_LOAD * max_bucket_size))
    entries = entries.withColumn("cell", F.pmod(F.xxhash64(bucket_key), F.lit(n_cells)))
    cell_sizes = (
        entries.groupBy("cell", "mask").count().filter(F.col("count") > max_bucket_size)
    )
    oversized_cells = materialize(
        cell_sizes.drop("count").join(F.broadcast(refined_masks), "mask")
    )
    return (
        lookup(entries, oversized_cells, ["cell", "mask"], "left")
        .selectExpr("fingerprint", "explode(coalesce(finer, array(mask))) AS mask")
        .repartition(bucket_key, "mask")
        .sortWithinPartitions(bucket_key, "mask", "fingerprint")
        .mapInArrow(
            lambda batches: _link_buckets(batches, radius), "high bigint, low bigint"
        )
    )


def covering_masks(bits: int, radius: int) -> list[int]:
    """Build masks, each over about half of ``bits``, such that any ``radius`` positions are all excluded by some mask.

    Each bit position is assigned a non-zero vector of ``radius + 1`` bits. A vector's mask contains the positions whose
    assigned vector has an odd dot product with it. For any ``radius`` vectors, some non-zero vector is orthogonal to
    all of them. Masks are signed 64-bit integers, matching Spark's ``bigint``.
    """
    vectors = range(1, 2 ** (radius + 1))
    bit_values = [
        bit
        for bit in (
            *(1 << position for position in range(BITS - 1)),
            -(1 << (BITS - 1)),
        )
        if bits & bit
    ]
    assignments = list(
        zip(bit_values, cycle(random.Random(0).sample(vectors, len(vectors))))
    )
    return [
        sum(bit for bit, assigned in assignments if (assigned & vector).bit_count() % 2)
        for vector in vectors
    ]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts), NOT_SPACE)
    word_bytes, offsets = to_utf8_buffer(words.values)
    joined_bytes = np.insert(
        np.frombuffer(word_bytes, np.uint8), offsets[1:], ord(" ")
    ).tobytes()
    offsets = offsets + np.arange(len(offsets))

    shingle_sizes = np.minimum(words.counts(), shingle_words)
    n_shingles = np.where(shingle_sizes > 0, words.counts() - shingle_sizes + 1, 0)
    first_word = concat_ranges(words.first[:-1], n_shingles)
    starts = offsets[first_word]
    ends = offsets[first_word + np.repeat(shingle_sizes, n_shingles)] - 1
    shingles = map(
        joined_bytes.__getitem__, map(slice, memoryview(starts), memoryview(ends))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(starts)
    )

    # Building a histogram per byte and converting it to bit counts takes an eighth of the work of counting each bit.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ byte_to_bits for histogram in histograms]
    )
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for entries sorted by bucket. Each batch's last bucket is buffered because it may be incomplete."""
    values = np.empty(0, np.int64)
    masks = np.empty(0, np.int64)
    for batch in batches:
        values = np.append(values, batch["fingerprint"])
        masks = np.append(masks, batch["mask"])
        buckets = np.cumsum(
            _differs_from_previous(values & masks) | _differs_from_previous(masks)
        )
        last_bucket_start = np.searchsorted(buckets, buckets.max(initial=0))
        yield from _spanning_links(
            buckets[:last_bucket_start], values[:last_bucket_start], radius
        )
        values = values[last_bucket_start:]
        masks = masks[last_bucket_start:]
    yield from _spanning_links(np.zeros_like(values), values, radius)


def _spanning_links(
    buckets: np.ndarray, values: np.ndarray, radius: int
) -> Iterator[pa.RecordBatch]:
    """Link each value to the minimum of its connected component within its bucket, traversing all buckets at once.

    Each iteration removes one pivot per bucket and compares it with the unvisited values. The pivot is an already
    visited value if there is one; otherwise it is the smallest value, which starts a new component.
    """
    roots = values.copy()
    visited = np.zeros(len(values), bool)
    while len(values):
        bucket_starts = np.flatnonzero(_differs_from_previous(buckets))
        bucket_sizes = np.diff(bucket_starts, append=len(values))
        pivots = np.maximum(
            bucket_starts,
            np.maximum.reduceat(np.arange(len(values)) * visited, bucket_starts),
        )
        visited[pivots] = True
        sources = np.repeat(pivots, bucket_sizes)
        neighbours = np.flatnonzero(
            ~visited
            & (np.bitwise_count((values ^ values[sources]).view(np.uint64)) <= radius)
        )
        roots[neighbours], visited[neighbours] = roots[sources[neighbours]], True
        if len(neighbours):
            yield pa.record_batch(
                {"high": values[neighbours], "low": roots[neighbours]}
            )
        remaining = np.repeat(
            ~np.logical_and.reduceat(visited, bucket_starts), bucket_sizes
        )
        remaining[pivots] = False
        buckets = buckets[remaining]
        values = values[remaining]
        roots = roots[remaining]
        visited = visited[remaining]


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]
    )
