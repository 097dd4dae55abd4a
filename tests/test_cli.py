"""End-to-end CLI tests, run in workflow order from CSV ingestion to recommendations."""

import json
import re

import pytest

from tastemill import cli
from tastemill.operators.factors.model import FactorSettings
from tastemill.plans.training import load_recommender
from tastemill.sources.drops import CATALOG, RATINGS, SYNOPSES
from tastemill.sources.warehouse import Warehouse
from tests.drop_folder import may
from tests.planted import make_low_rank_ratings, make_themed_catalog
from tests.support import collect_sorted, write_csv


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("cli")


@pytest.fixture(scope="module")
def warehouse(spark, folder) -> Warehouse:
    return Warehouse(spark, str(folder / "warehouse"))


@pytest.fixture(scope="module")
def run(spark, folder, warehouse):
    """Write two days of CSV drops, load the first, and provide a CLI runner that returns the exit code."""

    def run_cli(*args) -> int:
        return cli.main([warehouse.location, *map(str, args)], spark)

    drops_dir = folder / "in" / "drops"
    for day, new_ids in ((may(9), range(30, 60)), (may(10), range(30))):
        titles = make_themed_catalog()[new_ids.start :]
        write_csv(
            drops_dir / CATALOG.file_name(day),
            CATALOG.headers,
            (row[:5] for row in titles),
        )
        write_csv(
            drops_dir / SYNOPSES.file_name(day),
            SYNOPSES.headers,
            ((row[0], "", row[5]) for row in titles),
        )
        ratings = (row[1:] for row in make_low_rank_ratings() if row[2] in new_ids)
        write_csv(drops_dir / RATINGS.file_name(day), RATINGS.headers, ratings)
    assert run_cli("create") == 0
    object_keys = (
        "drops/anime_with_synopsis_2024-05-09.csv",
        "drops/ratings_2024-05-09.csv",
    )
    event = {
        "Records": [
            {"s3": {"bucket": {"name": "in"}, "object": {"key": key}}}
            for key in object_keys
        ]
    }
    (folder / "event.json").write_text(json.dumps(event))
    assert run_cli("notify", 1, folder / "event.json", "--root", f"{folder}/") == 0
    return run_cli


def test_load_skips_files_already_ingested_by_notify(run, warehouse, folder, capsys):
    assert collect_sorted(warehouse["catalog"].read(), "anime_id") == [
        (anime_id,) for anime_id in range(30, 60)
    ]
    assert run("load", folder / "in" / "drops") == 0
    assert capsys.readouterr().out.count("duplicate") == 2
    assert warehouse["catalog"].read().filter("synopsis != ''").count() == 60
    assert warehouse["ratings"].read().count() == len(make_low_rank_ratings())
    assert not warehouse["ratings_quarantine"].exists()
    assert run("replay") == 0


def test_compact_preserves_ratings_in_single_file(run, warehouse):
    ratings_before = collect_sorted(warehouse["ratings"].read())
    assert run("compact") == 0
    assert collect_sorted(warehouse["ratings"].read()) == ratings_before
    assert len(warehouse["ratings"].read().inputFiles()) == 1


def test_load_exits_with_error_for_missing_file(run, folder, capsys):
    assert run("load", folder / "ratings_2024-06-01.csv") == 1
    assert "does not exist" in capsys.readouterr().err


def test_query_results_can_be_published_profiled_and_clustered(run, warehouse, capsys):
    assert (
        run(
            "sql",
            "SELECT anime_id, type, length(synopsis) AS size FROM catalog",
            "--into",
            "sizes",
        )
        == 0
    )
    spec = {"histograms": {"size": 3}, "boxes": [["size", "type"]]}
    assert (
        run(
            "profile",
            "--select",
            "SELECT * FROM sizes",
            "--spec",
            json.dumps(spec),
            "--into",
            "report",
        )
        == 0
    )
    assert warehouse["report"].read().filter("section = 'histogram'").count() == 3
    feature_args = (
        "SELECT * FROM sizes",
        "--features",
        "type",
        "size",
        "--codes",
        '{"type": {"TV": 1, "OVA": 900}}',
    )
    assert run("cluster", *feature_args, "--k", 2, "--into", "kinds") == 0
    type_clusters_df = (
        warehouse["kinds"].read().dropna().select("type", "cluster").distinct()
    )
    assert collect_sorted(type_clusters_df) == [("OVA", 2), ("TV", 1)]
    assert run("elbow", *feature_args, "--key", "anime_id", "--k", 1, 2) == 0
    assert "score" in capsys.readouterr().out


def test_pipeline_produces_cluster_and_scored_recommendations(run, warehouse):
    assert run("words", "--max-words", 5, "--phrases") == 0
    assert run("topics", "--topics", 2) == 0
    assert run("cluster-titles", "--k", 2) == 0
    query = "SELECT user_id AS who, anime_id AS what, rating / 2 AS stars FROM ratings"
    rating_args = (
        "--select",
        query,
        "--columns",
        "who",
        "what",
        "stars",
        "--scale",
        0.5,
        5,
        "--sample",
        2000,
    )
    assert run("train", *rating_args, "--model", "knn", "--neighbours", 10) == 0
    assert warehouse["recommender_error"].read().first().n_test == 400
    assert run("recommend", "--users", 0, "--length", 2, "--threshold", 2.5) == 0
    recs_df = (
        warehouse["recommendations"]
        .read()
        .filter("coalesce(rating, 3) BETWEEN 2.5 AND 5")
    )
    assert collect_sorted(recs_df, "strategy", "place") == [
        ("cluster", 1),
        ("cluster", 2),
        ("scored", 1),
        ("scored", 2),
    ]


def test_refresh_and_recommend_all_write_recommendations(run, warehouse, folder):
    assert (
        run(
            "refresh",
            folder / "in" / "drops",
            "--users",
            0,
            "--factors",
            2,
            "--iterations",
            3,
        )
        == 0
    )
    assert (
        warehouse["recommendations"]
        .read()
        .filter("strategy = 'scored' AND rating >= 6")
        .count()
        > 0
    )
    assert run("recommend-all", "--length", 1, "--threshold", 1) == 0
    assert warehouse["user_recommendations"].read().count() == 150


def test_recommend_with_custom_candidates_and_clusters_then_backtest(
    run, warehouse, folder
):
    candidate_args = (
        "--candidates",
        "SELECT anime_id AS id, name FROM catalog WHERE type = 'OVA'",
        "id",
        "name",
    )
    cluster_args = (
        "--clusters",
        "SELECT anime_id, anime_id < 30 AS cluster FROM catalog",
    )
    assert (
        run("recommend", "--users", 0, "--threshold", 1, *candidate_args, *cluster_args)
        == 0
    )
    recs = warehouse["recommendations"].read().collect()
    assert {(row.strategy, row.anime_id % 2) for row in recs} == {
        ("scored", 1),
        ("cluster", 1),
    }
    assert all(
        (row.anime_id < 30) == (row.seed_anime_id < 30)
        for row in recs
        if row.strategy == "cluster"
    )

    top_anime_id = (
        warehouse["user_recommendations"].read().filter("user_id = 0").first().anime_id
    )
    holdout_path = write_csv(
        folder / RATINGS.file_name(may(11)),
        RATINGS.headers,
        [(0, top_anime_id, 9), (-1, 999, 9)],
    )
    assert run("backtest", holdout_path, "--length", 2, "--threshold", 1) == 0
    assert collect_sorted(warehouse["backtest_summary"].read())[1] == (
        "scored",
        1,
        0.5,
        1,
        1,
    )


def test_training_supports_tuned_hyperparameters_and_string_ids(run, warehouse):
    assert run("tune", '{"n_iterations": [1, 6]}', "--factors", 2, "--folds", 2) == 0
    assert run("train", "--model", "tuned") == 0
    assert load_recommender(warehouse).settings == FactorSettings(
        n_factors=2, n_iterations=6
    )
    ratings_query = (
        "SELECT user_id, name, rating FROM ratings JOIN catalog USING (anime_id)"
    )
    assert (
        run("train-own", ratings_query, "user_id", "name", "rating", "--into", "named")
        == 0
    )
    assert warehouse["named_mf_error"].read().first().rmse < 1
    request_query = (
        "SELECT 1 AS request_id, -1L AS user, 2 AS num_recos, 1 AS rating_threshold"
    )
    assert run("recommend-own", "named", request_query, "SELECT name FROM catalog") == 0
    assert (
        warehouse["named_recommendations"].read().filter("item LIKE 'title %'").count()
        == 2
    )


def test_backfill_loads_archive_and_passes_audit(run, warehouse, folder, capsys):
    write_csv(
        folder / "archive" / "lot 1" / "ratings_2020-01-01.csv",
        ["rating", "anime_id", "user_id"],
        [(8, 59, -5)],
    )
    assert run("backfill", folder / "archive") == 0
    assert collect_sorted(
        warehouse["ratings"].read().filter("user_id = -5"), "anime_id", "rating"
    ) == [(59, 8)]
    assert run("audit") == 0
    assert len(re.findall(r"(true|false)\| +0\|", capsys.readouterr().out)) == 9
