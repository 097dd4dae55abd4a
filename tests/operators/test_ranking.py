from itertools import accumulate

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tastemill.operators import ranking
from tests.support import collect_sorted


def test_top_k_per_group_and_overall(frame):
    df = frame([("a", 1), ("a", 3), ("a", 2), (None, 9)], "g string, x int")
    assert collect_sorted(ranking.top_k(df, ["g"], [F.desc("x")], 2)) == [
        (None, 9, 1),
        ("a", 2, 2),
        ("a", 3, 1),
    ]
    assert collect_sorted(ranking.top_k(df, [], ["x"], 2), "x", "place") == [
        (1, 1),
        (2, 2),
    ]


def test_top_k_applies_partial_limit_before_shuffle(spark, capsys):
    ranking.top_k(
        spark.range(100).selectExpr("id % 2 AS g", "id"), ["g"], ["id"], 3
    ).explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out


def test_rows_are_numbered_in_order_across_partitions(spark):
    df = spark.range(500).selectExpr("(id * 37) % 500 * 10 AS key").repartition(5)
    numbered_df, stats = ranking.number_rows(
        df, [F.desc("key")], "no", start=2**40, top=F.max("key")
    )
    assert collect_sorted(numbered_df, "no", "key") == [
        (2**40 + i, 4990 - 10 * i) for i in range(500)
    ]
    assert stats == {"n_rows": 500, "top": 4990}


def test_unordered_row_numbers_are_contiguous_with_empty_partitions_and_task_retries(
    spark,
):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = (
        spark.range(0, 80, numPartitions=4)
        .filter("id NOT BETWEEN 20 AND 39")
        .mapInArrow(fail_once, "id bigint")
    )
    numbered_df, stats = ranking.number_rows(df, [], "no", start=0)
    assert collect_sorted(numbered_df, "no") == [(i,) for i in range(60)]
    assert stats["n_rows"] == 60


def test_numbering_within_groups_includes_the_null_group(frame):
    df = frame(
        [(None, 5), (None, 4), *[("hot", x) for x in range(30)], ("z", 1)],
        "g string, x int",
    )
    numbered_df, sizes_df = ranking.number_rows_within_groups(df, ["g"], ["x"], "nth")
    assert collect_sorted(numbered_df) == [
        (None, 4, 0),
        (None, 5, 1),
        *[("hot", x, x) for x in range(30)],
        ("z", 1, 0),
    ]
    assert collect_sorted(sizes_df) == [(None, 2), ("hot", 30), ("z", 1)]


@pytest.mark.parametrize("rows_per_window", [1000, 7])
def test_running_totals_are_independent_of_window_partitioning(
    frame, monkeypatch, rows_per_window
):
    monkeypatch.setattr(ranking, "ROWS_PER_WINDOW", rows_per_window)
    weights = {None: [2, 3], "hot": [1 + i % 4 for i in range(40)]}
    df = frame(
        [(g, i, n) for g, ns in weights.items() for i, n in enumerate(ns)],
        "g string, x int, n bigint",
    )
    expected = [
        (g, i, cumsum - ns[i], sum(ns))
        for g, ns in weights.items()
        for i, cumsum in enumerate(accumulate(ns))
    ]
    assert (
        collect_sorted(
            ranking.with_running_total(df, ["g"], "x", "n"), "g", "x", "before", "total"
        )
        == expected
    )


def test_explode_range_emits_every_index_for_any_length(frame, monkeypatch):
    monkeypatch.setattr(ranking, "RANGE_STEP", 4)
    lengths = [-1, 0, 1, 4, 9]
    exploded_df = ranking.explode_range(
        frame([(n,) for n in lengths], "n int"), F.col("n"), "i"
    )
    assert collect_sorted(exploded_df) == [(n, i) for n in lengths for i in range(n)]
