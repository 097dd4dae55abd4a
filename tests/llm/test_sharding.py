import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tastemill.llm import sharding
from tastemill.llm.sharding import histogram_sort, shard_documents, write_shards
from tests.llm.texts import make_edge_case_rows, make_prose
from tests.support import sort_rows, collect_sorted


def assert_balanced(rows, n_shards, tolerance):
    """Assert that slots are contiguous and each shard boundary is within the guaranteed distance of its target byte offset."""
    slots = sorted((row.shard, row.slot) for row in rows)
    assert all(
        [slot for _, slot in group] == list(range(len(group)))
        for group in group_by_shard(slots)
    )
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(n_shards)
    ]
    assert sum(shard_sizes) == sum(row.size for row in rows)
    max_error = max(
        tolerance * sum(shard_sizes) / n_shards, max(row.size for row in rows) / 2
    )
    assert all(
        abs(offset - sum(shard_sizes) * i / n_shards) <= max_error
        for i, offset in enumerate(accumulate(shard_sizes), 1)
    )


def group_by_shard(slots):
    return [list(group) for _, group in groupby(slots, lambda pair: pair[0])]


@pytest.mark.parametrize("n_shards", [1, 7])
def test_skewed_keys_are_sorted_into_balanced_shards(frame, n_shards):
    rng = random.Random(5)
    keys = [
        *range(1500),
        *(rng.getrandbits(62) for _ in range(500)),
        None,
        2**63 - 1,
        -(2**63) + 1,
    ]
    df = frame([(key, rng.randint(1, 50)) for key in keys], "key bigint, size bigint")
    sharded_rows = histogram_sort(
        df, F.col("key"), F.col("size"), n_shards, tolerance=0
    ).collect()
    assert_balanced(sharded_rows, n_shards, 0)
    assert [
        (row.key,)
        for row in sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
    ] == sort_rows(zip(keys))


def test_duplicates_are_adjacent_and_hot_key_is_split_across_shards(documents):
    rows = [(i, make_prose(i // 2 if i % 3 else -7, 20)) for i in range(3000)]
    sharded_rows = sorted(
        shard_documents(documents(rows), 16).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    assert_balanced(sharded_rows, 16, 0.001)
    assert len(list(groupby(row.text for row in sharded_rows))) == len(
        {text for _, text in rows}
    )
    assert (
        len({row.shard for row in sharded_rows if row.text == make_prose(-7, 20)}) >= 5
    )


@pytest.mark.parametrize(
    "hot_id", [None, 7], ids=["copies without ids", "one repeated row"]
)
def test_hot_key_is_split_even_when_rows_are_identical(documents, hot_id):
    rows = [
        (i, make_prose(i, 20)) if i % 3 else (hot_id, make_prose(-7, 20))
        for i in range(3000)
    ]
    sharded_df = shard_documents(
        documents(rows).withColumn("serial", F.lit("my serial")), 16
    )
    sharded_rows = sharded_df.collect()
    assert_balanced(sharded_rows, 16, 0.001)
    assert sort_rows((row.doc_id, row.text) for row in sharded_rows) == sort_rows(rows)
    assert {row.serial for row in sharded_rows} == {"my serial"} and sharded_df.columns[
        -3:
    ] == ["serial", "shard", "slot"]


@pytest.mark.parametrize("n_repeats", [100, 10_000])
def test_shard_assignment_is_independent_of_input_order(documents, n_repeats):
    rows = [
        *((i, make_prose(i // 2, 20)) for i in range(2000)),
        *[(7, "again"), (None, "and again")] * n_repeats,
    ]
    forward_df, reversed_df = (
        shard_documents(documents(input_rows), 16) for input_rows in (rows, rows[::-1])
    )
    assert collect_sorted(forward_df) == collect_sorted(reversed_df)
    assert_balanced(forward_df.collect(), 16, 0.001)


def test_edge_case_rows_round_trip_through_parquet(spark, documents, tmp_path):
    rows = [*((i, make_prose(i, 500)) for i in range(60)), *make_edge_case_rows()]
    write_shards(shard_documents(documents(rows), 4), str(tmp_path / "shards"))
    actual_df = spark.read.parquet(str(tmp_path / "shards"))
    expected = [
        (doc_id, text, len((text or "").encode()) + 1, "my key", "my cell")
        for doc_id, text in rows
    ]
    assert collect_sorted(
        actual_df, "doc_id", "text", "size", "key", "cell"
    ) == sort_rows(expected)
    assert_balanced(actual_df.collect(), 4, 0.001)


def test_handles_empty_input_and_fewer_rows_than_shards(documents):
    assert shard_documents(documents([]), 4).count() == 0
    assert_balanced(
        shard_documents(documents([(1, "a"), (2, None)]), 16).collect(), 16, 0.001
    )


def test_plan_has_one_shuffle_and_no_python_udfs(documents, capsys):
    shard_documents(documents([(i, make_prose(i, 5)) for i in range(20)]), 4).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") - plan.count("BroadcastExchange") == 1
    assert "Python" not in plan


def test_collected_histogram_size_is_bounded_regardless_of_range_count(
    spark, monkeypatch
):
    histograms = []
    original_histogram = sharding._histogram
    monkeypatch.setattr(sharding, "MOST_RANGE_BYTES", 40)
    monkeypatch.setattr(
        sharding,
        "_histogram",
        lambda *args: histograms.append(original_histogram(*args)) or histograms[-1],
    )
    assert_balanced(
        shard_documents(
            spark.range(60_000).selectExpr("id doc_id", "hex(id) text"), 2
        ).collect(),
        2,
        0.001,
    )
    assert sum(map(len, histograms)) <= sharding.PROBES_PER_PASS
