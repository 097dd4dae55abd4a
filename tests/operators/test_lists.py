import random
import re
from collections import Counter

import pytest

from tastemill.operators import lists
from tastemill.operators.constraints import RATINGS_TABLE
from tests.support import collect_sorted

SEEN_SCHEMA = "user_id bigint, anime_id bigint"
REQUEST_SCHEMA = (
    "request_id bigint, user_id bigint, num_recos int, rating_threshold int"
)
CLUSTER_SCHEMA = "anime_id bigint, cluster int"


def test_from_requests_applies_defaults_and_drops_zero_length_requests(frame):
    requests = lists.ListRequests.from_requests(
        frame([(1, 7, None, None), (2, 7, 25, 9), (3, 8, 0, 1)], REQUEST_SCHEMA)
    )
    assert collect_sorted(requests.rows) == [(1, 7, 10, 6), (2, 7, 25, 9)]
    assert (requests.longest, requests.few_users) == (25, [7])


@pytest.mark.parametrize("few_asks", [lists.FEW_ASKS, 1])
def test_get_unseen_titles_for_small_and_large_user_sets(frame, monkeypatch, few_asks):
    monkeypatch.setattr(lists, "FEW_ASKS", few_asks)
    users_df = frame([(1,), (1,), (-2,), (3,)], "user_id bigint")
    titles_df = frame(
        [(10, "same"), (11, "same")], "anime_id bigint, anime_name string"
    )
    seen_df = frame([(1, 10), (1, 10), (3, 10), (3, 11), (4, 11)], SEEN_SCHEMA)
    assert collect_sorted(lists.get_unseen_titles(users_df, titles_df, seen_df)) == [
        (-2, 10, "same"),
        (-2, 11, "same"),
        (1, 11, "same"),
    ]
    assert (
        lists.get_unseen_titles(users_df.filter("false"), titles_df, seen_df).collect()
        == []
    )


def test_large_top_n_is_applied_per_salt_first(spark, frame, capsys):
    requests = lists.ListRequests.from_requests(
        frame([(0, 7, 1500, 1), (1, 7, 3, 1)], REQUEST_SCHEMA)
    )
    candidates_df = (
        spark.range(8000)
        .selectExpr("id % 2 AS list_id", "id div 2 AS anime_id")
        .join(requests.rows, "list_id")
    )
    top_n_df = requests.cut(candidates_df, ["anime_id"])
    expected = [
        (list_id, rank, rank - 1)
        for list_id, n in enumerate([1500, 3])
        for rank in range(1, n + 1)
    ]
    assert collect_sorted(top_n_df, "list_id", "place", "anime_id") == expected
    top_n_df.explain()
    assert re.search(r"hashpartitioning\(list_id\S+ lane", capsys.readouterr().out)


def test_score_threshold_is_applied_before_rounding(frame):
    ratings_by_title = {1: [6] * 249 + [5], 2: [6] * 7 + [7], 3: [11, 11], 4: [6]}
    ratings_df = frame(
        [
            (title, rating)
            for title in ratings_by_title
            for rating in ratings_by_title[title]
        ],
        "anime_id bigint, rating int",
    )
    assert collect_sorted(lists.mean_rating_scores(ratings_df)) == [
        (2, 6.12),
        (3, 10),
        (4, 6),
    ]


def test_returns_top_scored_unseen_titles_per_user(frame):
    rng = random.Random(0)
    scores = {title: rng.choice([6.5, 7.0, 9.25]) for title in range(40)}
    ranked = sorted(scores, key=lambda title: (-scores[title], title))
    seen = {0: ranked, 1: ranked[:38], 2: ranked[:20], 3: [99], 4: [ranked[0]] * 60}
    seen |= {user: rng.sample(ranked, user) for user in range(5, 30)}
    expected = [
        (user, rank, title, scores[title])
        for user in seen
        for rank, title in enumerate(
            [title for title in ranked if title not in seen[user]][:4], 1
        )
    ]
    seen_df = frame(
        [(user, title) for user in seen for title in seen[user]], SEEN_SCHEMA
    )
    result_df = lists.top_scored_unseen(
        frame(scores.items(), "anime_id bigint, rating double"), seen_df, n=4
    )
    assert collect_sorted(result_df) == expected


def test_cluster_recommendations_start_from_liked_title_and_may_return_fewer_than_n(
    frame,
):
    clusters_df = frame(
        [*((title, 1) for title in range(6)), (6, 2), (7, 2), (8, 3)], CLUSTER_SCHEMA
    )
    rows = [
        *((1, title, rating) for title, rating in [(0, 9), (0, 9), (1, 3), (6, 5)]),
        *((2, title, 10) for title in range(100, 110)),
        (2, 6, 9),
        (3, 8, 10),
    ]
    ratings_df = frame(
        [(i, *rating) for i, rating in enumerate(rows)], RATINGS_TABLE.schema
    )
    requests = [
        (1, 1, 10, 6),
        (2, 1, 2, 6),
        (3, 1, 10, 10),
        (4, 2, 10, 6),
        (5, 3, 10, 6),
        (6, 99, 10, 6),
    ]
    actual = collect_sorted(
        lists.recommend_from_same_cluster(
            lists.ListRequests.from_requests(frame(requests, REQUEST_SCHEMA)),
            ratings_df,
            clusters_df,
        )
    )
    lengths = {1: 4, 2: 2}
    assert [row[:5] for row in actual] == [
        (list_id, 1, i + 1, 0, 1)
        for list_id in lengths
        for i in range(lengths[list_id])
    ]
    assert {row[5] for row in actual} == {2, 3, 4, 5}


def test_cluster_sampling_is_uniform_and_deterministic(frame):
    clusters_df = frame([(title, title // 10) for title in range(20)], CLUSTER_SCHEMA)
    ratings_df = frame(
        [(i, i // 2, i % 2 * 10, 8) for i in range(1200)], RATINGS_TABLE.schema
    )

    def collect_recommendations(df, seed: int) -> list[tuple]:
        return collect_sorted(
            lists.recommend_from_same_cluster(
                lists.ListRequests.for_users(df, n=3), df, clusters_df, seed
            )
        )

    baseline = collect_recommendations(ratings_df, seed=1)
    assert (
        baseline
        == collect_recommendations(ratings_df.repartition(5), seed=1)
        != collect_recommendations(ratings_df, seed=2)
    )
    counts = Counter(title for *_, title in baseline)
    assert set(counts) == set(range(20)) - {0, 10}
    assert all(65 < count < 135 for count in counts.values())
