"""Detect and remove benchmark-contaminated training documents using suffix arrays (Lee et al., 2022).

Each task splits its documents into shards, builds a word-level suffix array per shard and binary-searches it for
every benchmark suffix. The benchmark is broadcast in blocks of bounded size. If it fits in one block, the corpus is
neither persisted nor shuffled. Otherwise the suffix arrays are persisted and scanned once per block.
In both cases each suffix array is built only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.columns import with_optimizer_barrier
from tastemill.llm.frames import (
    arrow_iterator_udf,
    unique_column_name,
    map_batch_streams,
    text_or_empty,
)
from tastemill.llm.suffix_array import LcpIndex, SuffixArray
from tastemill.llm.words import (
    LOWER_ALPHANUMERIC,
    lengths_to_offsets,
    group_into_lists,
    concat_ranges,
    split_words,
    to_struct_array,
)
from tastemill.operators.ranking import with_running_total
from tastemill.operators.skew import lookup
from tastemill.runtime import materialize, create_scratch_folder, store

MAX_OCCURRENCES_PER_CHUNK = 1 << 19

_OVERLAP_SCHEMA = """
    spans array<struct<start: bigint, stop: bigint>>,
    matches array<struct<item_id: string, length: bigint, doc_start: bigint, item_start: bigint>>
"""
_WORD = r"[0-9A-Za-z[^\x00-\x7F]]++"
_SHARD_SCHEMA = "digests array<string>, vocabulary array<string>, n_words binary, numbers binary, suffixes binary"


class Search(NamedTuple):
    """Match window size and per-task data size settings. Only ``window_words`` affects the result."""

    window_words: int = 10
    shard_bytes: int = 3 << 20
    benchmark_block_bytes: int = 16 << 20


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    search: Search = Search(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's exact word-level overlaps with the ``(item_id, text)`` rows of ``benchmark``.

    A match requires ``window_words`` consecutive words of an item, or the whole item if it is shorter. Words are runs
    of digits, letters and non-ASCII characters, with A-Z lower-cased. Positions are zero-based word offsets.
    The output contains the id column and:

    * ``n_words``: the document's word count;
    * ``n_hit``: the number of words covered by matches;
    * ``spans``: the ``[start, stop)`` ranges covered by matches;
    * ``matches``: the ``length`` and positions of the longest match per matched item. Ties go to the earliest match.

    Null text is treated as empty in both documents and items. Null and duplicate ids are passed through, and duplicate
    documents each produce a row. Benchmark rows are deduplicated, and an empty benchmark matches nothing.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    texts_df = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    overlaps_df = _with_overlap(texts_df, benchmark, search, "text", "overlap").select(
        "id", "overlap.*"
    )
    n_hit = F.expr(
        "aggregate(spans, 0L, (n, span) -> n + span.stop - span.start) AS n_hit"
    )
    return overlaps_df.select(
        F.col("id").alias(id_column), "n_words", n_hit, "spans", "matches"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: Search = Search(),
    text_column: str = "text",
) -> DataFrame:
    """Drop rows in which :func:`benchmark_overlaps` finds a match. All columns and rows with null text are kept."""
    name = unique_column_name(docs, "overlap")
    return (
        _with_overlap(docs, benchmark, search, text_column, name)
        .filter(F.size(f"{name}.spans") == 0)
        .drop(name)
    )


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, search: Search, text_column: str, name: str
) -> DataFrame:
    """Add the overlap struct as column ``name``.

    A single benchmark block is searched directly in a UDF. Results from multiple blocks are joined on the text digest.
    """
    text = text_or_empty(text_column)
    blocks = _split_benchmark(benchmark, search.benchmark_block_bytes)
    if len(blocks) == 1:
        return docs.withColumn(
            name,
            _search_in_place(
                docs.sparkSession, _broadcast_block(blocks[0]), search, text
            ),
        )

    shards = _build_shard_indexes(
        docs.select(text), max(search.shard_bytes, search.benchmark_block_bytes)
    )
    block_results = [
        _search_stored(shards, block, search.window_words) for block in blocks
    ]
    digest_column = unique_column_name(docs, "digest")
    overlaps_df = materialize(
        _merge_block_overlaps(reduce(DataFrame.union, block_results)).toDF(
            digest_column, name
        )
    )
    fields = (
        F.coalesce(f"{name}.{field}", F.array()).alias(field)
        for field in ("spans", "matches")
    )
    overlap = F.struct(
        F.regexp_count(text, F.lit(_WORD)).cast("bigint").alias("n_words"), *fields
    )
    joined_df = lookup(
        docs.withColumn(digest_column, F.sha2(text, 256)),
        overlaps_df,
        digest_column,
        "left",
    )
    return joined_df.withColumn(name, overlap).drop(digest_column)


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and split them into blocks of about ``block_bytes``. Always returns at least one block."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty("text").alias("text")
    ).distinct()
    sized_df = items_df.selectExpr(
        "*", "xxhash64(*) AS at", "octet_length(concat_ws(' ', item_id, text)) AS size"
    )
    blocks_df = with_running_total(sized_df, [], "at", "size").withColumn(
        "block", F.expr(f"before div {block_bytes}")
    )
    blocks_df, metrics = store(blocks_df, numbers=F.collect_set("block"))
    return [
        blocks_df.filter(f"block = {idx}").select("item_id", "text")
        for idx in sorted(metrics["numbers"] or [0])
    ]


def _broadcast_block(block: DataFrame) -> Broadcast:
    sorted_items = sorted(
        map(tuple, block.collect()), key=lambda item: (item[0] or "", item[1])
    )
    return block.sparkSession.sparkContext.broadcast(sorted_items)


def _search_in_place(
    spark: SparkSession, shared: Broadcast, search: Search, text: Column
) -> Column:
    # A shard much smaller than the block would cost far more to search than to index.
    shard_bytes = max(
        search.shard_bytes, sum(len(item_text) for _, item_text in shared.value)
    )

    def search_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items = _BenchmarkBlock.of(shared.value, search.window_words)
        return (
            _search_shard(texts, items) for texts in _iter_shards(batches, shard_bytes)
        )

    return with_optimizer_barrier(
        arrow_iterator_udf(spark, search_shards, f"n_words bigint, {_OVERLAP_SCHEMA}")(
            text
        )
    )


def _build_shard_indexes(texts_df: DataFrame, shard_bytes: int) -> DataFrame:
    """Build and persist one row per shard, containing its text digests, encoded words and suffix array."""

    def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _iter_shards((batch.column(0) for batch in batches), shard_bytes):
            shard = _EncodedTexts.of(texts)
            digests = pa.array([sha256(text.as_buffer()).hexdigest() for text in texts])
            lists = [
                pa.ListArray.from_arrays([0, len(arr)], arr.cast("string"))
                for arr in (digests, shard.vocabulary)
            ]
            int_arrays = shard.n_words, shard.numbers, SuffixArray(shard.numbers).order
            packed = [pa.array([arr.astype("<i4").tobytes()]) for arr in int_arrays]
            yield pa.record_batch(
                lists + packed,
                ["digests", "vocabulary", "n_words", "numbers", "suffixes"],
            )

    path = f"{create_scratch_folder(texts_df.sparkSession)}/shards"
    # Write one row group per shard so that writers and readers hold only one shard in memory at a time.
    map_batch_streams(texts_df, index_shards, _SHARD_SCHEMA).write.option(
        "parquet.block.row.count.limit", 1
    ).parquet(path)
    return texts_df.sparkSession.read.schema(_SHARD_SCHEMA).parquet(path)


def _search_stored(shards: DataFrame, block: DataFrame, window_words: int) -> DataFrame:
    """Return ``(digest, spans, matches)`` for texts that overlap a block, then destroy the block's broadcast."""
    shared = _broadcast_block(block)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = _BenchmarkBlock.of(shared.value, window_words)
        for digests, vocabulary, *packed in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            n_words, word_ids, order = (
                np.frombuffer(blob.as_buffer(), "<i4").astype(np.int64)
                for blob in packed
            )
            shard = _EncodedTexts(
                word_ids,
                lengths_to_offsets(n_words + 1)[:-1],
                n_words,
                vocabulary.values,
            )
            _, spans, matches = _find_overlaps(
                shard, SuffixArray(word_ids, order), items
            ).flatten()
            result_batch = pa.record_batch(
                [digests.values, spans, matches], ["digest", "spans", "matches"]
            )
            yield result_batch.filter(pc.greater(spans.value_lengths(), 0))

    overlaps_df = materialize(
        map_batch_streams(shards, search_shards, f"digest string, {_OVERLAP_SCHEMA}")
    )
    shared.destroy()
    return overlaps_df


def _merge_block_overlaps(overlaps_df: DataFrame) -> DataFrame:
    """Combine the results of all blocks by digest, merging overlapping or adjacent spans as within a single block."""
    grouped_df = overlaps_df.groupBy("digest").agg(
        *(
            F.expr(f"sort_array(flatten(collect_set(spans)).{bound}) AS {bound}s")
            for bound in ("start", "stop")
        ),
        F.expr("sort_array(flatten(collect_set(matches))) AS matches"),
    )
    starts_expr = (
        "filter(starts, (start, i) -> coalesce(start > get(stops, i - 1), true))"
    )
    stops_expr = "filter(stops, (stop, i) -> coalesce(stop < get(starts, i + 1), true))"
    spans_expr = (
        f"zip_with({starts_expr}, {stops_expr}, (start, stop) -> struct(start, stop))"
    )
    return grouped_df.selectExpr("digest", f"struct({spans_expr} AS spans, matches)")


class _EncodedTexts(NamedTuple):
    """Texts encoded as a flat array of word ids. Text ``i`` starts at ``starts[i]`` and ends with a unique sentinel."""

    numbers: np.ndarray
    starts: np.ndarray
    n_words: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> _EncodedTexts:
        words = split_words(pc.ascii_lower(texts), LOWER_ALPHANUMERIC)
        word_ids, vocabulary = words.encoded()
        text_indices = np.arange(len(texts))
        terminated_ids = np.insert(
            word_ids, words.first[1:], len(vocabulary) + text_indices
        )
        return cls(
            terminated_ids, words.first[:-1] + text_indices, words.counts(), vocabulary
        )

    def owner(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1


class _BenchmarkBlock(NamedTuple):
    """An encoded benchmark block, with the suffixes long enough to match and the minimum match length of each."""

    ids: pa.Array
    symbols: _EncodedTexts
    suffixes: np.ndarray
    needed: np.ndarray

    @classmethod
    def of(
        cls, block: list[tuple[str | None, str]], window_words: int
    ) -> _BenchmarkBlock:
        symbols = _EncodedTexts.of(
            pa.array([text for _, text in block], pa.large_string())
        )
        width = np.minimum(symbols.n_words, window_words)
        n_windows = np.where(width > 0, symbols.n_words - width + 1, 0)
        ids = pa.array([item_id for item_id, _ in block], pa.string())
        return cls(
            ids,
            symbols,
            concat_ranges(symbols.starts, n_windows),
            np.repeat(width, n_windows),
        )

    def spelled_like(self, shard: _EncodedTexts) -> np.ndarray:
        """Re-encode the block with the shard's vocabulary. Sentinels and out-of-vocabulary words map to -1."""
        shard_word_ids = (
            pc.index_in(self.symbols.vocabulary, shard.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        return np.append(shard_word_ids, np.full(len(self.ids), -1))[
            self.symbols.numbers
        ]


def _iter_shards(batches: Iterator[pa.Array], min_bytes: int) -> Iterator[pa.Array]:
    buffer: list[pa.Array] = []
    for batch in batches:
        buffer.append(batch)
        if sum(texts.nbytes for texts in buffer) >= min_bytes:
            yield pa.concat_arrays(buffer)
            buffer = []
    if buffer:
        yield pa.concat_arrays(buffer)


def _search_shard(texts: pa.Array, items: _BenchmarkBlock) -> pa.Array:
    shard = _EncodedTexts.of(texts)
    return _find_overlaps(shard, SuffixArray(shard.numbers), items)


def _find_overlaps(
    shard: _EncodedTexts, suffixes: SuffixArray, items: _BenchmarkBlock
) -> pa.Array:
    windows = _MatchedWindows.find(suffixes, items.spelled_like(shard), items)
    hit_mask = windows.words_hit()
    longest = np.empty((5, 0), np.int64)
    for shard_pos, block_pos, length in windows.maximal_matches(hit_mask):
        candidates = [
            shard.owner(shard_pos),
            items.symbols.owner(block_pos),
            -length,
            shard_pos,
            block_pos,
        ]
        longest = np.hstack([longest, candidates])
        longest = longest[:, np.lexsort(longest[::-1])]
        longest = longest[
            :, np.unique(longest[0] * len(items.ids) + longest[1], return_index=True)[1]
        ]

    doc_idx, item_idx, neg_length, shard_pos, block_pos = longest
    matches = to_struct_array(
        item_id=items.ids.take(item_idx),
        length=-neg_length,
        doc_start=shard_pos - shard.starts[doc_idx],
        item_start=block_pos - items.symbols.starts[item_idx],
    )
    start, stop = np.flatnonzero(np.diff(hit_mask, prepend=False)).reshape(-1, 2).T
    span_doc_idx = shard.owner(start)
    spans = to_struct_array(
        start=start - shard.starts[span_doc_idx], stop=stop - shard.starts[span_doc_idx]
    )
    return to_struct_array(
        n_words=shard.n_words,
        spans=group_into_lists(spans, span_doc_idx, len(shard.starts)),
        matches=group_into_lists(matches, doc_idx, len(shard.starts)),
    )


class _MatchedWindows(NamedTuple):
    """Benchmark windows found in a shard, each with its start position, width and suffix array range."""

    suffixes: SuffixArray
    pattern: np.ndarray
    starts: np.ndarray
    width: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def find(
        cls, suffixes: SuffixArray, pattern: np.ndarray, items: _BenchmarkBlock
    ) -> _MatchedWindows:
        low, high = suffixes.find(pattern, items.suffixes, items.needed)
        return cls(
            suffixes,
            pattern,
            *(
                column[low < high]
                for column in (items.suffixes, items.needed, low, high)
            ),
        )

    def words_hit(self) -> np.ndarray:
        """Return a mask of shard positions covered by a match. Identical windows share a range and are marked once."""
        order = self.suffixes.order
        hit_mask = np.zeros(len(order), bool)
        for width in np.unique(self.width):
            starts = order[
                _range_coverage_mask(
                    self.low[self.width == width],
                    self.high[self.width == width],
                    len(order),
                )
            ]
            hit_mask |= _range_coverage_mask(starts, starts + width, len(order))
        return hit_mask

    def maximal_matches(self, hit_mask: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the shard positions, block positions and lengths of the maximal exact matches, in chunks.

        Adjacent suffixes preceded by the same word form a *run*. If that word also precedes the window, every match in
        the run is part of a longer one, so the run is skipped without being enumerated.
        """
        if not len(self.starts):
            return
        order = self.suffixes.order
        symbols = self.suffixes.symbols
        # Matches lie within the covered words, so index only those, with a sentinel after each contiguous span.
        pattern_mask = _range_coverage_mask(
            self.starts, self.starts + self.width, len(self.pattern)
        )
        masked_symbols = np.append(
            np.where(hit_mask, symbols, -1), np.where(pattern_mask, self.pattern, -2)
        )
        indices = np.flatnonzero(
            (masked_symbols >= 0) | (np.roll(masked_symbols, 1) >= 0)
        )
        lcp = LcpIndex(
            masked_symbols[indices],
            np.diff(np.flatnonzero(~pattern_mask), prepend=-1).max(),
        )

        prev_symbols = symbols[order - 1]
        bounds = np.append(
            np.flatnonzero(np.diff(prev_symbols, prepend=-1)), len(order)
        )
        first_run = np.searchsorted(bounds, self.low, "right") - 1
        stop_run = np.searchsorted(bounds, self.high)
        for window, run in _expand_ranges_in_chunks(first_run, stop_run):
            is_left_maximal = (
                prev_symbols[bounds[run]] != self.pattern[self.starts[window] - 1]
            )
            window = window[is_left_maximal]
            run = run[is_left_maximal]
            low = np.maximum(bounds[run], self.low[window])
            high = np.minimum(bounds[run + 1], self.high[window])
            for range_idx, rank in _expand_ranges_in_chunks(low, high):
                shard_pos = order[rank]
                block_pos = self.starts[window[range_idx]]
                yield shard_pos, block_pos, lcp.lengths(
                    *np.searchsorted(indices, [shard_pos, len(symbols) + block_pos])
                )


def _range_coverage_mask(
    starts: np.ndarray, stops: np.ndarray, size: int
) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one ``[start, stop)`` range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def _expand_ranges_in_chunks(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand ``[start, stop)`` ranges into parallel arrays of range indices and values, yielded in chunks."""
    sizes = stops - starts
    for chunk in np.split(
        np.arange(len(sizes)),
        np.flatnonzero(np.diff(np.cumsum(sizes) // MAX_OCCURRENCES_PER_CHUNK)) + 1,
    ):
        yield np.repeat(chunk, sizes[chunk]), concat_ranges(starts[chunk], sizes[chunk])
