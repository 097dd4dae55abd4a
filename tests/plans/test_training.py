import time
from contextlib import suppress
from pathlib import Path

import pytest

from tastemill.operators import tuning
from tastemill.operators.constraints import RATINGS_TABLE
from tastemill.operators.factors.model import FactorSettings
from tastemill.operators.lists import ListRequests
from tastemill.operators.neighbours.model import NeighbourSettings
from tastemill.operators.tuning import ParamGrid, error_curves, rank_candidates
from tastemill.plans.training import load_recommender, train_recommender
from tastemill.runtime import materialize
from tests.planted import make_low_rank_ratings
from tests.support import approx_rows, collect_sorted

REQUEST_SCHEMA = (
    "request_id bigint, user string, num_recos int, rating_threshold double"
)
LIST_ENTRY_SCHEMA = (
    "list_id bigint, user_id bigint, place int, anime_id bigint, rating double"
)


@pytest.fixture(scope="module")
def ratings(frame):
    return materialize(frame(make_low_rank_ratings(), RATINGS_TABLE.schema))


@pytest.mark.parametrize(
    "settings",
    [FactorSettings(n_factors=2), NeighbourSettings(k=10)],
    ids=["mf", "knn"],
)
def test_saved_model_reproduces_holdout_predictions(warehouse, ratings, settings):
    held_out = train_recommender(
        warehouse, ratings, settings, test_share=0.1, split_seed=3
    ).held_out
    metrics = warehouse["recommender_error"].read().first()
    assert metrics.n_test == -(-ratings.count() // 10)
    assert metrics.rmse < 0.6 * metrics.mean_only_rmse

    loaded_model = load_recommender(warehouse)
    columns = ("user_id", "anime_id", "estimate")
    assert loaded_model.settings == settings
    predictions = loaded_model.predict(held_out.select("user_id", "anime_id"))
    assert collect_sorted(predictions, *columns) == approx_rows(
        collect_sorted(held_out, *columns)
    )


def test_ranking_ignores_float_noise_and_error_curves_include_best_candidate(frame):
    scores = [
        (5, "b", 1, 0.9 + 1e-12),
        (10, "a", 1, 0.9),
        (5, "a", 1, 1.0),
        (10, "b", 1, 1.1),
    ]
    ranked = rank_candidates(
        frame(scores, "k int, measure string, n_test bigint, rmse double"),
        ["k", "measure"],
    )
    assert collect_sorted(error_curves(ranked, ["k", "measure"])) == approx_rows(
        [
            ("k", "5", 0.9, True),
            ("k", "10", 1.1, False),
            ("measure", "b", 0.9, True),
            ("measure", "a", 1.0, False),
        ]
    )


@pytest.mark.parametrize(("n_ratings", "at_once"), [(1000, 6), (25_000_000, 1)])
def test_large_fits_run_sequentially(spark, monkeypatch, n_ratings, at_once):
    concurrency_levels = []
    folds_df = spark.range(3).toDF("fold")
    monkeypatch.setattr(folds_df, "count", lambda: n_ratings)
    monkeypatch.setattr(
        tuning,
        "concurrently",
        lambda _spark, _job, _items, concurrency: concurrency_levels.append(concurrency)
        or [],
    )
    tuning.cross_validate(folds_df, 3, FactorSettings())
    tuning.run_grid_search(folds_df, 3, tuning.NEIGHBOUR_GRID)
    assert concurrency_levels == [at_once, at_once]


def exists(df) -> bool:
    return any(Path(file.removeprefix("file:")).exists() for file in df.inputFiles())


@pytest.mark.parametrize(
    "settings",
    [FactorSettings(n_iterations=1), NeighbourSettings(k=2)],
    ids=["mf", "knn"],
)
def test_cross_validation_cleans_up_shuffle_files(spark, settings):
    def count_shuffle_bytes() -> int:
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        total = 0
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                total += (file_stat := path.stat()).st_size * (
                    file_stat.st_mtime >= start_time
                )
        return total

    session = spark.newSession()
    start_time = time.time()
    columns = (
        "id % 997 AS user_id",
        "id % 101 AS anime_id",
        "double(id % 7) AS rating",
        "int(1 + id % 2) AS fold",
    )
    assert (
        tuning.cross_validate(
            materialize(session.range(9000).selectExpr(*columns)), 1, settings
        ).count()
        == 1
    )
    # Spark deletes shuffle files asynchronously. Only the small shuffle outputs from row counts may remain.
    deadline = time.monotonic() + 10
    while count_shuffle_bytes() > 2000 and time.monotonic() < deadline:
        time.sleep(0.1)
    assert count_shuffle_bytes() <= 2000


def test_grid_search_builds_rating_blocks_once_per_fold(ratings, monkeypatch):
    requested_sizes = []
    build_blocks = tuning.RatingBlocks.of
    monkeypatch.setattr(
        tuning.RatingBlocks,
        "of",
        lambda df, size: requested_sizes.append(size) or build_blocks(df, size),
    )
    grid = ParamGrid(
        FactorSettings(n_factors=2, n_iterations=1), {"regularisation": [0.05, 50.0]}
    )
    scores = tuning.run_grid_search(
        ratings.selectExpr("*", "int(rating_id % 7) AS fold"), 1, grid
    )
    (_, low_reg_rmse), (_, high_reg_rmse) = collect_sorted(
        scores, "regularisation", "rmse"
    )
    assert low_reg_rmse < high_reg_rmse
    assert requested_sizes == [2]
