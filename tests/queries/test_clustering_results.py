"""Check the clustering queries against a single-node reference implementation of k-means."""

import numpy as np
import pytest
from tastemill.operators.user_profiles import PROFILE_COLUMNS
from tastemill.queries import clustering
from tastemill.queries.profiling_sql import TYPE_PROFILES
from tests import by_hand
from tests.queries.running import of
from tests.support import assert_same_rows, fetch_one

PROFILE_COLUMNS_SQL = ", ".join(PROFILE_COLUMNS)


def matrix(db, sql: str) -> np.ndarray:
    return np.array(db.sql(sql).fetchall(), dtype=float)


def load_profile_matrix(db) -> np.ndarray:
    return matrix(
        db, f"SELECT {PROFILE_COLUMNS_SQL} FROM ({TYPE_PROFILES}) ORDER BY user_id"
    )


def assert_as_good_as_ten_random_starts(assignments: np.ndarray, k: int) -> None:
    points = assignments[:, :-1]
    labels = assignments[:, -1]
    assert set(labels) == set(range(1, k + 1))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(1, k + 1)]
    )
    assert (
        by_hand.squared_distances(points, centroids).argmin(axis=1) + 1 == labels
    ).mean() >= 0.98
    assert by_hand.kmeans_cost(points, centroids) <= 1.1 * by_hand.kmeans_cost(
        points, by_hand.fit_kmeans_with_restarts(points, k)
    )


def assert_scores_near(db, points: np.ndarray, factor: float) -> None:
    assert db.sql("SELECT k, n_rows FROM result ORDER BY k").fetchall() == [
        (k, len(points)) for k in range(2, 16)
    ]
    for k in (2, 4, 8, 15):
        ratio = fetch_one(
            db, f"SELECT score FROM result WHERE k = {k}"
        ) / by_hand.cross_validate_cost(points, k)
        assert 1 / factor <= ratio <= factor


@of(clustering.user_segments)
@pytest.mark.parametrize("k", [6, 5, 4])
def test_user_segments(db, k):
    assert_same_rows(
        db,
        f"SELECT user_id, {PROFILE_COLUMNS_SQL} FROM result WHERE k = {k}",
        TYPE_PROFILES,
    )
    assert_as_good_as_ten_random_starts(
        matrix(db, f"SELECT {PROFILE_COLUMNS_SQL}, cluster FROM result WHERE k = {k}"),
        k,
    )


@of(clustering.user_kmeans_centroids)
def test_kmeans_with_fixed_initial_centroids_matches_reference(db):
    points = load_profile_matrix(db)
    centroids, labels = by_hand.run_lloyd(
        points, np.array(list(dict.fromkeys(map(tuple, points)))[:6])
    )
    clusters = [points[labels == i] for i in range(6)]
    expected = [
        (len(members), np.square(members - c).sum(), *c)
        for members, c in zip(clusters, centroids, strict=True)
    ]
    actual = matrix(
        db, f"SELECT n_users, cost, {PROFILE_COLUMNS_SQL} FROM result ORDER BY cluster"
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-9)


@of(clustering.user_elbow_scores)
def test_user_elbow_scores(db):
    assert_scores_near(db, load_profile_matrix(db), factor=1.3)
