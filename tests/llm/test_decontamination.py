import random
import re
import time
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import decontamination, queries
from tastemill.llm.decontamination import Search, benchmark_overlaps, drop_contaminated
from tastemill.llm.suffix_array import SuffixArray
from tests.llm.texts import make_edge_case_rows, make_prose
from tests.support import sort_rows, collect_sorted

BENCHMARK_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(text, items, window):
    """Return the word count, matched word count and longest matches by comparing all text and item offsets."""
    words = split_words(text)
    matched_positions = set()
    matches = []
    for item_id, item_text in set(items):
        item_words, candidates = split_words(item_text), []
        for pos, start in (
            (pos, start)
            for start, first in enumerate(item_words)
            for pos, w in enumerate(words)
            if w == first
        ):
            length = 0
            while start + length < len(item_words) and words[
                pos + length : pos + length + 1
            ] == [item_words[start + length]]:
                length += 1
            if length >= min(window, len(item_words)):
                candidates.append((-length, pos, start))
                matched_positions.update(range(pos, pos + length))
        if candidates:
            neg_length, pos, start = min(candidates)
            matches.append(
                (None if item_id is None else str(item_id), -neg_length, pos, start)
            )
    return len(words), len(matched_positions), tuple(sort_rows(matches))


def collect_matches(docs_df, benchmark_df, search):
    rows = benchmark_overlaps(docs_df, benchmark_df, search).collect()
    return sorted(
        (
            (r.doc_id, r.n_words, r.n_hit, tuple(sort_rows(map(tuple, r.matches))))
            for r in rows
        ),
        key=repr,
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=90), st.sampled_from([3, 2**31]))
def test_suffix_array_is_sorted(symbols, sentinel):
    symbols = [*symbols, sentinel]
    assert SuffixArray(np.array(symbols)).order.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@pytest.mark.parametrize(
    "search", [Search(5), Search(5, shard_bytes=1, benchmark_block_bytes=60)]
)
def test_matches_brute_force_regardless_of_shard_and_block_size(
    documents, frame, search
):
    rng = random.Random(4)

    def make_text(n_words):
        return "".join(
            rng.choice(["a", "B", "é1"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    items = [
        *((i, make_text(n)) for i, n in enumerate([4, 5, 9, 14, 20], 8)),
        (9, "a " * 12),
        (None, make_text(7)),
    ]
    items += [items[0], (20, None), (21, "?!"), (22, "one")]
    rows = [
        *((i, make_text(rng.randint(0, 40))) for i in range(250)),
        (300, "a " * 200),
        *make_edge_case_rows(),
    ]
    expected = sorted(
        ((doc_id, *brute_force_overlap(text, items, 5)) for doc_id, text in rows),
        key=repr,
    )
    assert (
        collect_matches(documents(rows), frame(items, BENCHMARK_SCHEMA), search)
        == expected
    )


def test_drops_only_documents_matching_a_full_window(documents, frame):
    item_words = make_prose(99, 30).split()
    contaminated = [
        (
            1,
            f"{make_prose(1, 50)} {'-'.join(item_words[7:17]).upper()} {make_prose(2, 50)}",
        ),
        (2, " ".join(item_words)),
    ]
    clean = [
        (3, " ".join(item_words[:9])),
        (4, " ".join(item_words[9:18])),
        *make_edge_case_rows(),
    ]
    result_df = drop_contaminated(
        documents([*contaminated, *clean]),
        frame([(0, " ".join(item_words))], BENCHMARK_SCHEMA),
    )
    assert collect_sorted(result_df) == collect_sorted(documents(clean))


@pytest.mark.parametrize(
    "search",
    [Search(), Search(benchmark_block_bytes=1)],
    ids=["one block", "a block per item"],
)
def test_merges_adjacent_and_nested_spans(documents, frame, search):
    benchmark_df = frame([(1, "a b"), (2, "c d e"), (3, "d")], BENCHMARK_SCHEMA)
    result = benchmark_overlaps(
        documents([(1, "x a b c d e 😀 a b")]), benchmark_df, search
    ).first()
    assert (result.n_words, result.n_hit, list(map(tuple, result.spans))) == (
        9,
        7,
        [(1, 6), (7, 9)],
    )


def test_reuses_stored_suffix_arrays_across_benchmark_blocks(
    documents, frame, monkeypatch
):
    files_per_call = []
    search_stored = decontamination._search_stored

    def search_stored_spy(shards_df, *args):
        files_per_call.append(sorted(shards_df.inputFiles()))
        return search_stored(shards_df, *args)

    monkeypatch.setattr(decontamination, "_search_stored", search_stored_spy)
    rows = [*((i, make_prose(i, 20)) for i in range(400)), *make_edge_case_rows()]
    search = Search(10, 1, 1)
    result_df = drop_contaminated(
        documents(rows), frame(rows[:3], BENCHMARK_SCHEMA), search
    )
    assert collect_sorted(result_df) == collect_sorted(
        documents(
            [
                row
                for row in rows[3:]
                if not brute_force_overlap(row[1], rows[:3], 10)[1]
            ]
        )
    )
    assert files_per_call == [files_per_call[0]] * 3
    metadata = [pq.read_metadata(path) for path in files_per_call[0]]
    assert (
        sum(meta.num_row_groups for meta in metadata)
        == sum(meta.num_rows for meta in metadata)
        > len(metadata)
    )
    assert (
        drop_contaminated(
            documents([]), frame(rows[:2], BENCHMARK_SCHEMA), search
        ).count()
        == 0
    )


def test_repeated_word_search_runs_in_near_linear_time():
    block = decontamination._BenchmarkBlock.of([("zeros", "0 " * 20_000)], 10)
    start_time = time.process_time()
    (result,) = decontamination._search_shard(
        pa.array(["x " + "0 " * 200_000]), block
    ).to_pylist()
    assert time.process_time() - start_time < 5
    assert result["spans"] == [{"start": 1, "stop": 200_001}]
    assert result["matches"] == [
        {"item_id": "zeros", "length": 20_000, "doc_start": 1, "item_start": 0}
    ]


def test_query_hashes_item_ids_in_string_order_and_reports_offsets(
    spark, documents, frame, tmp_path
):
    documents([(1, "nine and ten")]).write.parquet(f"{tmp_path}/documents.parquet")
    frame([(9, "nine"), (10, "ten")], BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    result = queries.benchmark_decontamination(spark, str(tmp_path)).first()
    assert result.items_sha256 == sha256(b"10,9").hexdigest()
    assert list(map(tuple, result.matches)) == [("10", 1, 2, 0), ("9", 1, 0, 0)]


def test_empty_tables(documents, frame):
    assert (
        drop_contaminated(documents([]), frame([(1, "a")], BENCHMARK_SCHEMA)).count()
        == 0
    )
    assert collect_matches(
        documents([(1, "a b")]), frame([], BENCHMARK_SCHEMA), Search()
    ) == [(1, 2, 0, ())]
    assert collect_matches(
        documents([(1, None)]), frame([(1, "a")], BENCHMARK_SCHEMA), Search()
    ) == [(1, 0, 0, ())]
