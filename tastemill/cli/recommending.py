"""Commands for recommender model selection, training and serving."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from tastemill.cli.options import (
    add_command,
    add_seed_option,
    add_stop_words_option,
    add_stream_options,
    stop_words,
)
from tastemill.operators.factors.model import FactorSettings
from tastemill.operators.lists import DEFAULT_LIST_LENGTH, DEFAULT_THRESHOLD
from tastemill.operators.neighbours.model import NeighbourSettings
from tastemill.operators.neighbours.similarity import MEASURES, DEFAULT_MEASURES
from tastemill.operators.ratings import RATING_SCALE, to_ratings_schema
from tastemill.operators.sampling import sample_exactly
from tastemill.operators.tuning import (
    FACTOR_GRID,
    MODEL_FAMILIES,
    NEIGHBOUR_GRID,
    ParamGrid,
    Settings,
    deserialize_settings,
)
from tastemill.plans import model_selection
from tastemill.plans.backtest import backtest_lists
from tastemill.plans.own_ratings import (
    OwnRatings,
    OwnRecommender,
    answer_own_requests,
    train_on_own_ratings,
)
from tastemill.plans.profiling import ACTIVE_RATINGS_SQL
from tastemill.plans.recommendations import (
    answer_requests,
    recommend_to_all,
    selected_titles,
)
from tastemill.plans.refresh import refresh_from_drops
from tastemill.plans.training import MODEL_TABLE, load_recommender, train_recommender
from tastemill.runtime import small_frame
from tastemill.sources.drops import RATINGS, read_drops
from tastemill.sources.warehouse import Warehouse
from tastemill.streaming.serving import request_stream, serve_requests

REQUEST_SCHEMA = (
    "request_id bigint, user_id bigint, num_recos int, rating_threshold double"
)


def add_commands(subparsers) -> None:
    """Register this module's subcommands and their options."""
    parser = add_command(subparsers, select_model)
    _add_rating_options(parser)
    parser.add_argument("--folds", type=int, default=3)
    parser.add_argument(
        "--neighbours", type=int, nargs="+", default=NEIGHBOUR_GRID.values["k"]
    )
    parser.add_argument(
        "--measure", choices=MEASURES, nargs="+", default=DEFAULT_MEASURES
    )
    parser.add_argument(
        "--title-based",
        action="store_true",
        help="compare titles with each other, not users",
    )
    parser.add_argument(
        "--factors", type=int, nargs="+", default=FACTOR_GRID.values["n_factors"]
    )
    parser.add_argument(
        "--regularisation",
        type=float,
        nargs="+",
        default=FACTOR_GRID.values["regularisation"],
    )
    add_seed_option(parser)

    parser = add_command(subparsers, tune)
    parser.add_argument(
        "values",
        type=json.loads,
        help='JSON, such as {"k": [20, 40], "user_based": [true, false]}',
    )
    _add_rating_options(parser)
    _add_model_options(parser)
    parser.add_argument("--folds", type=int, default=3)

    parser = add_command(subparsers, validate)
    _add_rating_options(parser)
    _add_model_options(parser)
    parser.add_argument("--folds", type=int, default=5)

    parser = add_command(subparsers, train)
    _add_rating_options(parser)
    _add_model_options(parser)
    parser.add_argument("--test-share", type=float, default=0.2)
    parser.add_argument(
        "--refit",
        action="store_true",
        help="keep a model of all ratings, not the one tested",
    )

    parser = add_command(subparsers, train_own)
    for name in ("select", "user", "item", "rating"):
        parser.add_argument(
            name,
            help=(
                "the ratings" if name == "select" else f"the name of the {name} column"
            ),
        )
    parser.add_argument(
        "--scale",
        type=float,
        nargs=2,
        default=RATING_SCALE,
        metavar=("LOWEST", "HIGHEST"),
    )
    parser.add_argument(
        "--into",
        required=True,
        metavar="NAME",
        help="how the published tables' names begin",
    )

    parser = add_command(subparsers, recommend_own)
    parser.add_argument("name", help="what train-own was given as --into")
    parser.add_argument(
        "requests", help="a SELECT of request_id, user, num_recos and rating_threshold"
    )
    parser.add_argument("candidates", help="a SELECT of the items on offer")
    parser.add_argument("--clusters", metavar="SELECT", help="items and their cluster")
    parser.add_argument("--models", choices=MODEL_FAMILIES, nargs="+", default=["mf"])
    add_seed_option(parser)

    parser = add_command(subparsers, recommend)
    _add_request_options(parser)
    parser.add_argument(
        "--candidates",
        nargs=3,
        metavar=("SELECT", "ID", "NAME"),
        help="the titles on offer",
    )
    parser.add_argument(
        "--clusters",
        metavar="SELECT",
        help="anime_id and cluster (default: title_clusters)",
    )
    add_seed_option(parser)

    parser = add_command(subparsers, backtest)
    parser.add_argument(
        "files",
        nargs="+",
        metavar="CSV",
        help="ratings drops that have not been loaded",
    )
    _add_recommendation_options(parser)
    add_seed_option(parser)

    _add_recommendation_options(add_command(subparsers, recommend_all))

    add_stream_options(add_command(subparsers, serve))

    parser = add_command(subparsers, refresh)
    parser.add_argument("folder", help="where the drops lie")
    _add_request_options(parser)
    _add_model_options(parser)
    add_stop_words_option(parser)
    parser.set_defaults(scale=RATING_SCALE)


def select_model(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Cross-validate k-NN and matrix factorisation parameter grids on the same folds."""
    knn_settings = NeighbourSettings(
        user_based=not args.title_based, scale=tuple(args.scale)
    )
    mf_settings = FactorSettings(seed=args.seed, scale=tuple(args.scale))
    grids = (
        ParamGrid(
            knn_settings, {"k": sorted(args.neighbours), "measure": args.measure}
        ),
        ParamGrid(
            mf_settings,
            {"n_factors": sorted(args.factors), "regularisation": args.regularisation},
        ),
    )
    cv_results = model_selection.select_recommender(
        warehouse, _load_ratings(warehouse, args), *grids, args.folds, args.seed
    )
    return cv_results.orderBy("mean_rmse")


def tune(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a cross-validated grid search for one model and save the best settings for --model tuned."""
    grid = ParamGrid(_build_model_settings(warehouse, args), args.values)
    result = model_selection.tune(
        _load_ratings(warehouse, args), grid, args.folds, args.seed
    )
    family = next(
        name
        for name, settings_cls in MODEL_FAMILIES.items()
        if isinstance(grid.base, settings_cls)
    )
    ranked = warehouse.publish(
        "tuning", result.ranked, family=family, best=asdict(result.best or grid.base)
    )
    return ranked.orderBy("mean_rmse")


def validate(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Cross-validate one model and report the error, fit time and test time per fold."""
    ratings = _load_ratings(warehouse, args)
    settings = _build_model_settings(warehouse, args)
    return model_selection.validate_recommender(
        ratings, settings, args.folds, args.seed
    )


def train(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Train a model, report its held-out error and save it for serving."""
    ratings = _load_ratings(warehouse, args)
    settings = _build_model_settings(warehouse, args)
    train_recommender(
        warehouse, ratings, settings, args.test_share, args.seed, args.refit
    )
    return warehouse[f"{MODEL_TABLE}_error"].read()


def train_own(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Train and evaluate both models on ratings from a custom SELECT query. String ids are supported."""
    source = OwnRatings(
        args.select, args.user, args.item, args.rating, tuple(args.scale)
    )
    return train_on_own_ratings(warehouse, source, args.into)


def recommend_own(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Generate recommendations from the train-own models, using the original ids from the training data."""
    models = {
        family: OwnRecommender.load(warehouse, args.name, family)
        for family in args.models
    }
    requests = warehouse.sql(args.requests)
    clusters = warehouse.sql(args.clusters) if args.clusters else None
    output_table = f"{args.name}_recommendations"
    return _sort_recommendations(
        answer_own_requests(
            warehouse,
            models,
            requests,
            args.candidates,
            clusters,
            args.seed,
            output_table,
        )
    )


def recommend(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Recommend the titles with the highest predicted ratings, plus titles from the same cluster as a liked title."""
    candidates = (
        selected_titles(warehouse, *args.candidates) if args.candidates else None
    )
    clusters = warehouse.sql(args.clusters) if args.clusters else None
    requests = _build_requests(warehouse.spark, args)
    return _sort_recommendations(
        answer_requests(
            warehouse, requests, args.seed, offered=candidates, clusters=clusters
        )
    )


def backtest(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Backtest each recommendation strategy by measuring its hits on titles that users later liked."""
    future_ratings = read_drops(warehouse.spark, RATINGS, args.files).filter(
        "NOT extra_fields"
    )
    backtest_lists(warehouse, future_ratings, args.length, args.threshold, args.seed)
    return warehouse["backtest_summary"].read()


def recommend_all(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Publish the titles with the highest predicted ratings for every user."""
    tables = warehouse["catalog"].read(), warehouse["ratings"].read()
    return recommend_to_all(
        warehouse, load_recommender(warehouse), *tables, args.length, args.threshold
    )


def serve(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Serve recommendation requests from Parquet files as they arrive in a folder."""
    serve_requests(
        warehouse, request_stream(warehouse.spark, args.folder), every=args.every
    ).awaitTermination()
    return warehouse["request_answers"].read()


def refresh(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load new file drops, retrain the topic, clustering and recommender models, and generate recommendations."""
    inputs = (
        stop_words(warehouse.spark, args),
        _build_requests(warehouse.spark, args),
        _build_model_settings(warehouse, args),
    )
    return _sort_recommendations(
        refresh_from_drops(warehouse, args.folder, *inputs, args.seed)
    )


def _add_rating_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--select",
        default=ACTIVE_RATINGS_SQL,
        help="the ratings to learn from (default: the active ones)",
    )
    parser.add_argument(
        "--columns", nargs=3, default=(), metavar=("USER", "TITLE", "RATING")
    )
    parser.add_argument(
        "--scale",
        type=float,
        nargs=2,
        default=RATING_SCALE,
        metavar=("LOWEST", "HIGHEST"),
    )
    parser.add_argument(
        "--sample",
        type=int,
        metavar="SIZE",
        help="use only a uniform sample of the ratings",
    )


def _load_ratings(warehouse: Warehouse, args: Namespace) -> DataFrame:
    ratings = to_ratings_schema(warehouse.sql(args.select), *args.columns)
    return (
        sample_exactly(ratings, ["rating_id"], args.sample, args.seed)
        if args.sample
        else ratings
    )


def _add_model_options(parser: ArgumentParser) -> None:
    model_help = "matrix factorisation, neighbours, what select-model chose, or what tune found best"
    parser.add_argument(
        "--model",
        choices=("mf", "knn", "chosen", "tuned"),
        default="mf",
        help=model_help,
    )
    parser.add_argument("--factors", type=int, default=FactorSettings.n_factors)
    parser.add_argument(
        "--regularisation", type=float, default=FactorSettings.regularisation
    )
    parser.add_argument("--iterations", type=int, default=FactorSettings.n_iterations)
    parser.add_argument("--neighbours", type=int, default=NeighbourSettings.k)
    parser.add_argument(
        "--measure", choices=MEASURES, default=NeighbourSettings.measure
    )
    parser.add_argument(
        "--min-support",
        type=int,
        default=1,
        help="how many ratings a neighbour must share",
    )
    parser.add_argument(
        "--title-based",
        action="store_true",
        help="compare titles with each other, not users",
    )
    add_seed_option(parser)


def _build_model_settings(warehouse: Warehouse, args: Namespace) -> Settings:
    if args.model == "chosen":
        return replace(
            model_selection.chosen_settings(warehouse), scale=tuple(args.scale)
        )
    if args.model == "tuned":
        metadata = warehouse["tuning"].commit(warehouse["tuning"].version()).facts
        return deserialize_settings(
            MODEL_FAMILIES[metadata["family"]], metadata["best"]
        )
    if args.model == "knn":
        knn_settings = NeighbourSettings(
            args.neighbours,
            args.measure,
            not args.title_based,
            min_support=args.min_support,
        )
        return replace(knn_settings, scale=tuple(args.scale))
    return FactorSettings(
        args.factors, args.regularisation, args.iterations, args.seed, tuple(args.scale)
    )


def _add_recommendation_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--length",
        type=int,
        default=DEFAULT_LIST_LENGTH,
        help="how many titles a list may have",
    )
    parser.add_argument(
        "--threshold",
        type=float,
        default=DEFAULT_THRESHOLD,
        help="the lowest rating that is liked",
    )


def _add_request_options(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--users", type=int, nargs="+", metavar="ID")
    source.add_argument(
        "--requests", metavar="PARQUET", help=f"a table of {REQUEST_SCHEMA}"
    )
    _add_recommendation_options(parser)


def _build_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.requests:
        return spark.read.parquet(args.requests)
    requests = [
        (request_id, user_id, args.length, args.threshold)
        for request_id, user_id in enumerate(args.users, 1)
    ]
    return small_frame(spark, requests, REQUEST_SCHEMA)


def _sort_recommendations(recommendations: DataFrame) -> DataFrame:
    return recommendations.orderBy("request_id", "strategy", "place")
