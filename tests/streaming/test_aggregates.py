import numpy as np
from tastemill.streaming import aggregates
from tests.drop_folder import may
from tests.support import collect_sorted, stopped_at


def test_profiles_count_each_record_once_across_restarts_and_compaction(
    warehouse, drops, lines, monkeypatch
):
    monkeypatch.setattr(aggregates, "REVISIONS_BEFORE_COMPACTION", 2)
    drops.rating_piece(
        2, (1, 1, 1, 9), (2, 2, 2, 7), (3, 2, 3, 1), (4, None, 1, 5), (5, 3, 1, -1)
    )
    aggregates.maintain_user_profiles(warehouse, lines())
    drops.rating_piece(2, (1, 1, 1, 9), (6, 1, 1, 9))
    drops.rating_piece(1, (1, 2, 1, 10))
    with stopped_at(lambda table, _: table == "user_profile_revisions"):
        aggregates.maintain_user_profiles(warehouse, lines())
    aggregates.maintain_user_profiles(warehouse, lines())

    profiles_df = aggregates.read_current_users(warehouse["user_profile_revisions"])
    columns = ("user_id", "n_ratings", "avg_tv_rating", "avg_movie_rating")
    assert collect_sorted(profiles_df, *columns) == [(1, 3, 7.33, 0), (2, 2, 10, 7)]
    assert len(warehouse["user_profile_revisions"].current()) == 2


def test_users_are_sorted_in_partitions_of_bounded_size(
    spark, warehouse, drops, lines, monkeypatch, capsys
):
    monkeypatch.setattr(aggregates, "MOST_USERS_PER_TASK", 10, raising=False)
    ratings_df = spark.range(2, 61).selectExpr(
        "id + 40 AS rating_id", "id AS user_id", "1L AS anime_id", "4 AS rating"
    )
    warehouse["ratings"].append(ratings_df)
    drops.rating_piece(1, *((user_id, user_id, 1, 9) for user_id in range(41, 71)))
    aggregates.maintain_user_profiles(warehouse, lines())

    table = warehouse["user_profile_revisions"]
    profiles_df = aggregates.read_current_users(table)
    assert len(table.read(table.current()[:1]).inputFiles()) == 6
    assert profiles_df.rdd.getNumPartitions() == 9
    profiles_df.explain()
    assert "Sort" not in capsys.readouterr().out.rpartition("Exchange")[2]
    assert collect_sorted(profiles_df, "user_id", "n_ratings", "avg_tv_rating") == [
        *((user_id, 1, 4) for user_id in range(1, 41)),
        *((user_id, 2, 6.5) for user_id in range(41, 61)),
        *((user_id, 1, 9) for user_id in range(61, 71)),
    ]


def test_late_records_are_aggregated_by_their_file_date(warehouse, drops, lines):
    drops.rating_piece(1, (1, 1, 1, 8))
    drops.rating_piece(2, (1, 1, 2, 8), (2, 1, 3, 8))
    aggregates.maintain_rating_distribution(warehouse, lines())
    drops.rating_piece(1, (1, 1, 1, 8), (2, 1, 1, 8), (3, 2, 1, 8), (4, 2, 1, 11))
    aggregates.maintain_rating_distribution(warehouse, lines())
    assert collect_sorted(warehouse["rating_distribution"].read()) == [
        (may(1), "TV", 8, 3, 0.75),
        (may(1), "TV", 11, 1, 0.25),
        (may(2), "Movie", 8, 1, 1),
    ]
