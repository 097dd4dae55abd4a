import random
from dataclasses import replace
from decimal import Decimal
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tastemill.operators import skew
from tastemill.operators.lists import ListRequests
from tastemill.operators.neighbours import (
    approximate,
    blocks,
    by_joins,
    candidates,
    in_task,
    packing,
)
from tastemill.operators.neighbours.approximate import approx_nearest_neighbours
from tastemill.operators.neighbours.blocks import BlockPlan
from tastemill.operators.neighbours.index import NeighbourIndex, SearchLimits
from tastemill.operators.neighbours.model import NeighbourModel, NeighbourSettings
from tastemill.operators.neighbours.search import (
    find_nearest_neighbours,
    estimate_from_neighbours,
)
from tastemill.operators.neighbours.similarity import DEFAULT_MEASURES
from tastemill.runtime import materialize
from tests.by_hand import BruteForceNeighbours
from tests.support import approx_rows, collect_sorted

PAIR_SCHEMA = "user_id bigint, anime_id bigint, rating double"
REQUEST_SCHEMA = "list_id bigint, user_id bigint, n int, threshold double"
HUB_IDS = (0, 2**40)
HEAVY_USER, LONER = -1, 5000

# Each configuration partitions the work differently; all must produce the same results.
LIMITS = {
    "one block without hubs": SearchLimits(),
    "hubs and salted lanes": SearchLimits(
        raters_per_lane=7, hub_pairs_per_rating=8, classes_per_hub=2
    ),
    "a hub cut by class": SearchLimits(
        block_ratings=600, raters_per_lane=16, hub_pairs_per_rating=8
    ),
    "two hubs cut by class": SearchLimits(
        1000, raters_per_lane=16, hub_pairs_per_rating=8, classes_per_hub=2
    ),
    "nearly all wide": SearchLimits(block_ratings=24, raters_per_lane=16),
}


@pytest.fixture(scope="module")
def ratings() -> list[tuple]:
    """Return skewed ratings: two hub titles, a long tail, one heavy user and one user with no co-rated titles."""
    rng, rating_by_pair = random.Random(0), {(LONER, 999): 7.0}
    for user in range(320):
        for hub, probability in zip(HUB_IDS, (0.85, 0.4), strict=True):
            if rng.random() < probability:
                rating_by_pair[user, hub] = rng.choice([3.0, 8.0, 9.5])
        for title in rng.sample(range(1, 120), rng.choice([0, 1, 1, 2, 5])):
            rating_by_pair[user, title] = rng.choice(
                [-2.0, 0.0, 1.0, 7.0, 7.0, 22 / 3, 10.0]
            )
    rating_by_pair |= {
        (HEAVY_USER, title): float(1 + title % 10) for title in range(120)
    }
    return [(*pair, rating) for pair, rating in rating_by_pair.items()]


@pytest.fixture(scope="module")
def pairs(frame, ratings):
    return materialize(frame(ratings, PAIR_SCHEMA))


@pytest.fixture(scope="module", params=LIMITS)
def index(request, pairs) -> NeighbourIndex:
    return NeighbourIndex.build(pairs, limits=LIMITS[request.param])


def test_nearest_neighbours_match_brute_force(frame, index, ratings):
    users = [HEAVY_USER, LONER, 12345, *range(40)]
    brute_force = BruteForceNeighbours(ratings)
    expected = [
        (user, measure, rank, *neighbour)
        for user in users
        for measure in DEFAULT_MEASURES
        for rank, neighbour in enumerate(brute_force.nearest(user, measure)[:3], 1)
    ]
    query_users_df = frame([(user,) for user in [*users, 0, None]], "user_id bigint")
    assert collect_sorted(
        find_nearest_neighbours(index, query_users_df, k=3)
    ) == approx_rows(expected)


def test_estimates_match_brute_force(frame, index, ratings):
    users = [HEAVY_USER, LONER, 12345, *range(25)]
    brute_force = BruteForceNeighbours(ratings)
    targets = [(user, title) for user in users for title in (*HUB_IDS, 7, 54321)] + [
        (30, title) for title in range(1, 90)
    ]
    expected = [
        (
            user,
            title,
            None,
            measure,
            k,
            1,
            *brute_force.estimate(user, title, measure, k),
        )
        for user, title in targets
        for measure in DEFAULT_MEASURES
        for k in (1, 4)
    ]
    estimates_df = estimate_from_neighbours(
        index,
        frame(targets, "user_id bigint, anime_id bigint"),
        [4, 1],
        DEFAULT_MEASURES,
    )
    assert collect_sorted(estimates_df) == approx_rows(expected)


@pytest.mark.parametrize("limits", ["hubs and salted lanes", "nearly all wide"])
def test_pearson_and_min_support_match_brute_force(frame, pairs, ratings, limits):
    index = replace(NeighbourIndex.build(pairs, limits=LIMITS[limits]), min_support=2)
    brute_force = BruteForceNeighbours(ratings, 2)
    targets = [
        (user, title) for user in (HEAVY_USER, *range(40)) for title in (*HUB_IDS, 7)
    ]
    measures = ["msd", "pearson"]
    expected = [
        (*pair, None, name, 4, 1, *brute_force.estimate(*pair, name, 4))
        for pair in targets
        for name in measures
    ]
    estimates_df = estimate_from_neighbours(
        index, frame(targets, "user_id bigint, anime_id bigint"), [4], measures
    )
    assert collect_sorted(estimates_df) == approx_rows(expected)


def test_recommendations_with_six_hubs_and_heavy_user_match_brute_force(spark, frame):
    rng = random.Random(1)
    rows = [
        (user, hub, rng.choice([4.0, 9.0]))
        for user in range(250)
        for hub in range(6)
        if rng.random() < 0.9
    ]
    rows += [
        (user, title, rng.randint(1, 10))
        for user in range(250)
        for title in rng.sample(range(6, 300), 2)
    ]
    rows += [(HEAVY_USER, title, float(1 + title % 10)) for title in range(2, 280)]
    ratings_df = materialize(frame(rows, PAIR_SCHEMA))
    brute_force = BruteForceNeighbours(rows)
    users = [HEAVY_USER, 0, 1, 2]
    limits = SearchLimits(
        block_ratings=1600,
        raters_per_lane=16,
        hub_pairs_per_rating=8,
        classes_per_hub=1,
    )
    model = NeighbourModel(
        NeighbourSettings(k=3),
        NeighbourIndex.build(ratings_df, limits=limits),
        ratings_df,
    )
    assert sorted(model.index.hubs) == list(range(6))

    requests = ListRequests.counted(
        ListRequests.for_users(
            frame([(user,) for user in users], "user_id bigint"), 1200, 1
        ).rows
    )
    actual = collect_sorted(
        model.recommend(requests, spark.range(300).toDF("anime_id"), ratings_df),
        "user_id",
        "anime_id",
        "rating",
    )
    unseen = sorted(
        (user, title)
        for user in users
        for title in brute_force.vias - set(brute_force.rated[user])
    )
    assert actual == [
        (*pair, pytest.approx(brute_force.estimate(*pair, "msd", 3)[0], abs=0.00501))
        for pair in unseen
    ]


@pytest.mark.parametrize(
    ("settings", "limits"),
    [
        (NeighbourSettings(k=3), "one block without hubs"),
        (NeighbourSettings(k=3, min_k=2, measure="cosine"), "hubs and salted lanes"),
        (NeighbourSettings(k=3, user_based=False), "a hub cut by class"),
    ],
    ids=["single lists", "merged lists", "between titles"],
)
def test_pruned_recommendations_match_exhaustive_scoring(
    spark, frame, ratings, monkeypatch, settings, limits
):
    monkeypatch.setattr(candidates, "ENTRIES_PER_SEGMENT", 5)
    monkeypatch.setattr(candidates, "SHORTLIST_PER_PLACE", 1)
    # Edge cases: user 6000 only rates 10, and user 6001's only neighbour rates the lowest title IDs 1.
    rows = [
        *ratings,
        (6000, 0, 10.0),
        (6001, 998, 8.0),
        (6002, 998, 10.0),
        *((6002, t, 1.0) for t in range(1, 15)),
    ]
    users = [HEAVY_USER, LONER, 12345, 6000, 6001, *range(30)]
    request_params = [(1, 6.0), (4, 1.0), (3, 9.5), (7, 6.0)]
    requests = [
        (i, user, *request_params[i % 4]) for i, user in enumerate(users * 2)
    ] + [(100, 40, 500, 7.0)]
    eligible_titles = [title for title in (*range(1000), HUB_IDS[1]) if title % 7 != 3]

    brute_force = BruteForceNeighbours(
        [row if settings.user_based else (row[1], row[0], row[2]) for row in rows]
    )
    expected = []
    brute_force.nearest = cache(brute_force.nearest)
    for list_id, user, n, threshold in requests:
        qualifying = []
        for title in set(eligible_titles) - {row[1] for row in rows if row[0] == user}:
            subject, via = (user, title) if settings.user_based else (title, user)
            estimate, n_neighbours, impossible = brute_force.estimate(
                subject, via, settings.measure, settings.k
            )
            if not impossible:
                estimate = round(
                    (
                        estimate
                        if n_neighbours >= settings.min_k
                        else min(max(brute_force.means[subject], 1), 10)
                    ),
                    9,
                )
                qualifying += [(-float(round(Decimal(str(estimate)), 2)), title)] * (
                    estimate >= threshold
                )
        expected += [
            (list_id, user, rank, t, -rating)
            for rank, (rating, t) in enumerate(sorted(qualifying)[:n], 1)
        ]

    ratings_df = materialize(frame(rows, PAIR_SCHEMA))
    model = NeighbourModel(
        settings,
        NeighbourIndex.build(ratings_df, settings.user_based, LIMITS[limits]),
        ratings_df,
    )
    titles_df = frame([(title,) for title in eligible_titles], "anime_id bigint")
    assert (
        collect_sorted(
            model.recommend(
                ListRequests(frame(requests, REQUEST_SCHEMA), 500),
                titles_df,
                ratings_df,
            )
        )
        == expected
    )


def test_candidate_count_does_not_grow_with_titles_unrated_by_neighbours(
    spark, frame, pairs
):
    def count_candidates(n_unrelated_titles: int) -> int:
        unrelated_df = spark.range(10_000, 10_000 + n_unrelated_titles).selectExpr(
            "id", "id AS anime_id", "10D"
        )
        ratings_df = materialize(pairs.union(unrelated_df))
        index = NeighbourIndex.build(
            ratings_df, limits=SearchLimits(hub_pairs_per_rating=1)
        )
        requests = ListRequests.counted(
            frame(
                [(user, user, 3, 1.0) for user in (LONER, *range(20))], REQUEST_SCHEMA
            )
        )
        titles_df = ratings_df.select("anime_id").distinct()
        recommendations_df = materialize(
            NeighbourModel(NeighbourSettings(), index, ratings_df).recommend(
                requests, titles_df, ratings_df
            )
        )
        return (
            candidates.PostingLists.of(index, requests, titles_df, ratings_df)
            .contenders(recommendations_df, (1, 10))
            .count()
        )

    assert count_candidates(3000) == count_candidates(1000) < 21 * 120 / 2


def test_wide_subject_joins_only_top_ranked_hub_raters(frame, pairs):
    index = NeighbourIndex.build(pairs, limits=LIMITS["a hub cut by class"])
    hub_only_subject = (
        index.subjects.filter("n_rated = 1 AND hub_0 IS NOT NULL").first().subject
    )
    query_df = frame(
        [(hub_only_subject, None, None)], "subject bigint, via bigint, degree bigint"
    )
    assert (
        3 * 3
        <= by_joins._find_candidates(index, query_df, 3, ["msd"]).count()
        <= 3 * 4
        < index.hubs[0] / 20
    )


def test_hub_count_is_based_on_cost_savings():
    assert SearchLimits().hub_count([10**8] * 6 + [10**6] * 20, n_ratings=10**10) == 6
    assert SearchLimits().hub_count([60_000, 7000, 6500], n_ratings=600_000) == 2


def test_block_sizes_do_not_exceed_limit(pairs):
    limits = LIMITS["a hub cut by class"]
    index = NeighbourIndex.build(pairs, limits=limits)
    null_columns = (
        "bigint(NULL) AS via",
        "double(NULL) AS rating",
        "bigint(NULL) AS degree",
    )
    plan = BlockPlan.of(index, index.subjects.selectExpr("subject", *null_columns), k=3)
    sizes_df = plan.run(
        lambda _, rater_lists: pa.table(
            {"n": [len(pc.list_flatten(rater_lists["raters"]))]}
        ),
        "n bigint",
    )
    sizes = [block.n for block in sizes_df.collect()]
    assert len(sizes) > 4
    assert max(sizes) <= limits.block_ratings < index.n_ratings
    assert (HEAVY_USER,) in collect_sorted(plan.wide_questions(), "subject")


def test_item_based_neighbours_match_brute_force(pairs, ratings):
    brute_force = BruteForceNeighbours(
        [(title, user, rating) for user, title, rating in ratings]
    )
    expected = [
        (title, "cosine", rank, *neighbour)
        for title in brute_force.means
        for rank, neighbour in enumerate(brute_force.nearest(title, "cosine")[:5], 1)
    ]
    index = NeighbourIndex.build(
        pairs, user_based=False, limits=SearchLimits(hub_pairs_per_rating=8)
    )
    assert list(index.hubs) == [HEAVY_USER]
    assert collect_sorted(
        find_nearest_neighbours(index, k=5, measures=["cosine"])
    ) == approx_rows(expected)


def test_approximate_neighbours_meet_quality_bound_for_every_user(pairs, ratings):
    actual = collect_sorted(
        approx_nearest_neighbours(NeighbourIndex.build(pairs), k=3, quality=0.9)
    )
    brute_force = BruteForceNeighbours(ratings)
    for user in brute_force.means:
        exact = brute_force.nearest(user, "msd")
        approx = [row[2:] for row in actual if row[0] == user]
        assert set(approx) <= set(exact)
        assert sum(similarity for *_, similarity in approx) >= 0.9 * sum(
            similarity for *_, similarity in exact[:3]
        )


@pytest.mark.parametrize(
    ("settings", "estimate"),
    [
        (NeighbourSettings(), 8.55),
        (NeighbourSettings(k=1, measure="cosine"), 6),
        (NeighbourSettings(min_k=3), 7),
        (NeighbourSettings(min_support=2), 9),
        (NeighbourSettings(measure="pearson"), 9),
        (NeighbourSettings(scale=(1, 5)), 5),
    ],
)
def test_estimate_matches_hand_computed_value(frame, settings, estimate):
    rows = [(1, 1, 8), (1, 2, 6), (2, 1, 8), (2, 2, 4), (2, 3, 9), (3, 1, 4), (3, 3, 2)]
    model = settings.fit(frame(rows, PAIR_SCHEMA))
    assert model.predict(
        frame([(1, 3, 9)], PAIR_SCHEMA)
    ).first().estimate == pytest.approx(estimate)


def test_unknown_similarity_measure_raises(pairs):
    with pytest.raises(ValueError, match="jaccard"):
        find_nearest_neighbours(NeighbourIndex.build(pairs), measures=["jaccard"])


def test_in_task_ranking_handles_values_that_overflow_single_sort_key():
    group = np.array([1, 0, 1, 1, 0])
    similarity = np.array([5, -3, 9, 5, 2])
    for tie_break in (np.array([4, 0, 9, 2, 1]), np.array([4, 0, 9, 2, 1]) * 2**40):
        top_indices, ranks = in_task._first_k(group, similarity, tie_break, k=2)
        assert (top_indices.tolist(), ranks.tolist()) == ([4, 1, 2, 3], [1, 2, 1, 2])


def test_multi_wave_search_matches_brute_force(pairs, ratings, monkeypatch):
    def materialize_spy(df):
        written_columns.append(df.columns)
        return materialize(df)

    written_columns = []
    brute_force = BruteForceNeighbours(ratings)
    monkeypatch.setattr(blocks, "materialize", materialize_spy)
    limits = replace(LIMITS["a hub cut by class"], wave_ratings=0, copies_per_wave=2)
    actual = collect_sorted(
        find_nearest_neighbours(
            NeighbourIndex.build(pairs, limits=limits), k=3, measures=["msd"]
        )
    )
    assert sum("similarity" in columns for columns in written_columns) > 1
    assert actual == approx_rows(
        (user, "msd", rank, *neighbour)
        for user in brute_force.means
        for rank, neighbour in enumerate(brute_force.nearest(user, "msd")[:3], 1)
    )


def test_list_packing_is_compact_and_lossless():
    ratings_by_via = {
        1: [(70_000, 7.0), (3, 9.5)],
        2: [(-(2**63), 22 / 3), (2**63 - 1, -1e-310)],
        3: [(0, 0.0)],
        4: [(9, 8.0)],
    }
    rater_lists = {
        via: [{"subject": rater, "rating": rating} for rater, rating in entries]
        for via, entries in ratings_by_via.items()
    }
    raters = pa.array(
        rater_lists.values(),
        pa.list_(pa.struct({"subject": pa.int64(), "rating": pa.float64()})),
    )
    batch = pa.record_batch(
        {"via": list(rater_lists), "lane": [0] * 4, "raters": raters}
    )
    packed = pa.Table.from_batches(
        packing.pack_lists([batch[:1], batch[:0], batch[1:]])
    )
    assert pc.binary_length(packed["raters"]).to_pylist() == [10, 32, 2, 3]
    unpacked = packing.unpack_lists(packed, ["subject", "rating"])
    assert {row["via"]: row["raters"] for row in unpacked.to_pylist()} == rater_lists
    assert len(packing.unpack_lists(packed[:0], ["subject", "rating"])) == 0


def test_candidate_raters_are_joined_after_group_selection(pairs, capsys):
    approximate._generate_candidate_pairs(
        NeighbourIndex.build(pairs), k=3, n_probes=2
    ).explain()
    plan = capsys.readouterr().out
    assert plan.index("Join") < plan.index("Window")


def test_large_index_is_aggregated_in_bounded_partitions(
    frame, pairs, ratings, monkeypatch
):
    monkeypatch.setattr(skew, "MOST_ROWS_GROUPED_PER_TASK", 200)
    monkeypatch.setattr(skew, "MOST_KEYS_BROADCAST", 1)
    index = NeighbourIndex.build(pairs, limits=LIMITS["a hub cut by class"])
    assert len(index.subjects.inputFiles()) >= len(ratings) / 200
    expected = [
        (3, "msd", rank, *neighbour)
        for rank, neighbour in enumerate(
            BruteForceNeighbours(ratings).nearest(3, "msd")[:3], 1
        )
    ]
    assert collect_sorted(
        find_nearest_neighbours(index, frame([(3,)], "user_id bigint"), 3, ["msd"])
    ) == approx_rows(expected)


def test_only_candidate_lists_include_rater_attributes(frame):
    index = NeighbourIndex.build(
        frame([(1, 10, 8), (2, 10, 6), (2, 20, 4), (3, 10, 9)], PAIR_SCHEMA)
    )
    queries_df = frame(
        [(1, 20, None, 1)], "subject bigint, via bigint, rating double, degree bigint"
    )
    plan = BlockPlan.of(index, queries_df, k=3)
    schema = "via bigint, described boolean"
    assert collect_sorted(
        plan.run(lambda _, rater_lists: rater_lists.drop_columns("raters"), schema)
    ) == [(10, False), (20, True)]


@pytest.mark.parametrize(
    "ids", [[], [5, -3, 5, 2**40], [2**63 - 1, -(2**63), 0, 2**63 - 1]]
)
def test_dense_ranks_follow_id_order_across_int64_range(ids):
    assert in_task._dense_ranks(np.array(ids, np.int64)).tolist() == [
        sorted(set(ids)).index(value) for value in ids
    ]


def test_waves_leave_only_result_files_in_checkpoint_dir(spark, pairs):
    index = NeighbourIndex.build(
        pairs, limits=SearchLimits(wave_ratings=0, copies_per_wave=0)
    )
    plan = replace(BlockPlan.of(index, index.ratings, k=3), n_blocks=5)
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = set(Path(checkpoint_dir).rglob("*.parquet"))
    result_df = plan.run(
        lambda queries, _: queries.select(["subject"]), "subject bigint"
    )
    new_dirs = {
        path.parent.parent.name
        for path in set(Path(checkpoint_dir).rglob("*.parquet")) - files_before
    }
    assert len(new_dirs) == 2 and new_dirs == {
        Path(path).parent.parent.name for path in result_df.inputFiles()
    }


def test_estimates_are_aggregated_before_each_wave_is_materialized(
    pairs, ratings, monkeypatch
):
    def sum_by_k(estimates_df):
        return estimates_df.groupBy("k").sum("estimate").toDF("k", "total")

    monkeypatch.setattr(BlockPlan, "_blocks_per_wave", lambda _: 2)
    monkeypatch.setattr(blocks, "LOAD_WORTH_A_BLOCK", 1)
    targets = [row[:2] for row in ratings if 0 <= row[0] < 20]
    brute_force = BruteForceNeighbours(ratings)
    targets_df = pairs.filter("user_id BETWEEN 0 AND 19")
    partial_sums_df = estimate_from_neighbours(
        NeighbourIndex.build(pairs), targets_df, [1, 4], condense=sum_by_k
    )
    assert (
        pairs.sparkSession.read.parquet(*partial_sums_df.inputFiles()).count() == 2 * 2
    )
    expected = [
        (k, sum(brute_force.estimate(*pair, "msd", k)[0] for pair in targets))
        for k in (1, 4)
    ]
    assert collect_sorted(partial_sums_df.groupBy("k").sum("total")) == approx_rows(
        expected
    )


def make_block_with_hub() -> in_task._BlockSearch:
    """Build a block where users 0-999 rate hub 0 either 7 or 8, and query user 0 co-rates title 1 with users 500-999."""
    raters = [
        {"subject": user, "rating": 5.0, "mean": 5.0, "hub_0": 7.0 + user % 2}
        for user in range(1000)
    ]
    rater_lists = pa.table(
        {
            "via": [0, 1],
            "described": [True, True],
            "raters": [raters, [raters[0], *raters[500:]]],
        }
    )
    queries = pa.Table.from_pylist(
        [
            raters[0] | {"via": None, "asked": True},
            raters[0] | {"via": 1, "asked": False},
        ]
    )
    return in_task._BlockSearch(
        queries, rater_lists, hubs=[0], k=3, measures=["msd"], min_support=1
    )


def test_search_considers_only_top_ranked_hub_only_candidates(monkeypatch):
    candidate_counts = []
    original_first_k = in_task._first_k
    monkeypatch.setattr(
        in_task,
        "_first_k",
        lambda group, *args: candidate_counts.append(len(group))
        or original_first_k(group, *args),
    )
    (result,) = make_block_with_hub().search()
    assert result.neighbour.tolist() == [2, 4, 6]
    assert candidate_counts == [500 + 3 + 1]


def test_hub_ranking_computes_similarity_once_per_class(monkeypatch):
    comparison_counts, (terms, formula) = [], in_task.MEASURES["msd"]
    monkeypatch.setitem(
        in_task.MEASURES,
        "msd",
        (lambda x, y: comparison_counts.append(len(x)) or terms(x, y), formula),
    )
    ranked = make_block_with_hub().ranked_by_hubs(np.array([8.0]).tobytes(), 0, "msd")
    assert ranked.tolist() == [*range(1, 1000, 2), *range(0, 1000, 2)]
    assert comparison_counts == [2]


def test_nearest_neighbour_search_omits_means_from_packed_lists(frame, monkeypatch):
    packed = []
    original_rater_lists = BlockPlan._rater_lists
    monkeypatch.setattr(
        BlockPlan,
        "_rater_lists",
        lambda *args: packed.append(original_rater_lists(*args)) or packed[-1],
    )
    index = NeighbourIndex.build(
        frame([(1, 10, 22 / 3), (1, 20, 19 / 3)], PAIR_SCHEMA), user_based=False
    )
    assert collect_sorted(
        find_nearest_neighbours(index, measures=["msd"]), "neighbour_id", "similarity"
    ) == [(10, 0.5), (20, 0.5)]
    assert collect_sorted(packed[0].selectExpr("length(traits)")) == [(2,)]


def test_many_queries_from_few_subjects_are_balanced_across_small_blocks(spark, frame):
    index = replace(
        NeighbourIndex.build(frame([(0, 0, 1.0)], PAIR_SCHEMA)), n_ratings=60_000_000
    )
    columns = (
        "id div 1000 AS subject",
        "id % 1000 AS via",
        "double(NULL) AS rating",
        "4000L AS degree",
    )
    plan = BlockPlan.of(index, spark.range(32_000).selectExpr(*columns), k=3)
    loads = [
        load
        for _, load in plan._asks()
        .filter("asked")
        .groupBy("block")
        .sum("degree")
        .collect()
    ]
    assert sum(loads) == 32_000 * 4000
    assert max(loads) < index.limits.block_ratings / 3
