"""Commands for querying, profiling, modelling and clustering warehouse data."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame

from tastemill.cli.options import (
    add_command,
    add_seed_option,
    add_stop_words_option,
    add_stream_options,
    stop_words,
)
from tastemill.operators.collocations import words_and_phrases
from tastemill.operators.corpus import SYNOPSIS_STOP_WORDS, word_frequencies
from tastemill.operators.features import coded, with_codes
from tastemill.operators.kmeans.fitting import elbow_scores
from tastemill.plans import clustering
from tastemill.plans.profiling import (
    ACTIVE_RATINGS_SQL,
    RATINGS_PROFILE,
    ProfileSpec,
    publish_profile,
)
from tastemill.plans.topics import build_topics, load_topic_model, save_topic_model
from tastemill.sources.warehouse import Warehouse
from tastemill.streaming import aggregates
from tastemill.streaming.ingest import rating_file_stream


def add_commands(subparsers) -> None:
    """Register this module's subcommands and their options."""
    parser = add_command(subparsers, sql)
    parser.add_argument("select")
    parser.add_argument(
        "--into", metavar="TABLE", help="publish the result under this name"
    )

    parser = add_command(subparsers, profile)
    parser.add_argument(
        "--select",
        default=ACTIVE_RATINGS_SQL,
        help="the rows to profile (default: the active ratings)",
    )
    parser.add_argument(
        "--spec",
        type=json.loads,
        help='such as {"histograms": {"rating": 10}, "shares": ["type"]}',
    )
    parser.add_argument("--into", metavar="TABLE", default="ratings_profile")

    parser = add_command(subparsers, words)
    _add_text_options(parser)
    parser.add_argument("--max-words", type=int, default=5000)
    parser.add_argument(
        "--phrases", action="store_true", help="rank two-word phrases among the words"
    )

    parser = add_command(subparsers, topics)
    _add_text_options(parser)
    parser.add_argument("--topics", type=int, default=3)
    parser.add_argument(
        "--extra-stop-words", nargs="*", default=SYNOPSIS_STOP_WORDS, metavar="WORD"
    )
    add_seed_option(parser)

    parser = add_command(subparsers, weigh_texts)
    _add_text_options(parser)
    parser.add_argument("--into", metavar="TABLE", required=True)

    parser = add_command(subparsers, follow)
    parser.add_argument("what", choices=("profiles", "segments", "distribution"))
    parser.add_argument(
        "--k", type=int, default=4, help="which published segmentation to follow"
    )
    add_stream_options(parser)

    parser = add_command(subparsers, segment_users)
    parser.add_argument("--k", type=int, nargs="+", default=(6, 5, 4))
    add_seed_option(parser)

    parser = add_command(subparsers, cluster_titles)
    parser.add_argument("--k", type=int, default=4)
    add_seed_option(parser)

    parser = add_command(subparsers, cluster)
    _add_feature_options(parser)
    parser.add_argument("--k", type=int, required=True)
    parser.add_argument("--into", metavar="TABLE", required=True)

    parser = add_command(subparsers, elbow)
    _add_feature_options(parser)
    parser.add_argument(
        "--key", required=True, help="a unique column, whose order the folds follow"
    )
    parser.add_argument("--k", type=int, nargs="+", default=range(2, 16))
    parser.add_argument("--folds", type=int, default=3)


def sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a SELECT query that can reference any warehouse table by name."""
    df = warehouse.sql(args.select)
    return warehouse.publish(args.into, df) if args.into else df


def profile(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Publish histograms, proportions, box plot statistics, scatter counts and correlations as one report."""
    spec = ProfileSpec(**args.spec) if args.spec else RATINGS_PROFILE
    return publish_profile(warehouse, args.select, spec, args.into)


def words(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Publish the most frequent words in a text column, weighted for a word cloud."""
    texts = warehouse.sql(args.select)
    count_terms = words_and_phrases if args.phrases else word_frequencies
    frequencies = count_terms(
        texts, stop_words(warehouse.spark, args), args.column, args.max_words
    )
    return warehouse.publish(f"{args.column}_words", frequencies).orderBy("place")


def topics(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Fit a topic model on a text column and publish per-title topic weights, topic descriptions and the model."""
    texts = warehouse.sql(args.select)
    stop_words_df = stop_words(warehouse.spark, args)
    model = build_topics(
        warehouse,
        texts,
        stop_words_df,
        args.column,
        args.extra_stop_words,
        args.topics,
        args.seed,
    )
    save_topic_model(warehouse, model)
    return warehouse[f"{args.column}_topic_terms"].read().orderBy("place", "topic")


def weigh_texts(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Infer and publish topic weights for new texts using the latest saved model, without retraining."""
    model = load_topic_model(warehouse, stop_words(warehouse.spark, args), args.column)
    return warehouse.publish(args.into, model.infer(warehouse.sql(args.select)))


def follow(warehouse: Warehouse, args: Namespace) -> None:
    """Incrementally update user profiles, user segments or the daily rating distribution from a ratings stream."""
    ratings_stream = rating_file_stream(warehouse.spark, args.folder)
    if args.what == "profiles":
        query = aggregates.maintain_user_profiles(warehouse, ratings_stream, args.every)
    elif args.what == "segments":
        centroids = clustering.published_segmentation(warehouse, args.k)
        query = aggregates.maintain_user_segments(
            warehouse, ratings_stream, centroids, args.every
        )
    else:
        query = aggregates.maintain_rating_distribution(
            warehouse, ratings_stream, args.every
        )
    query.awaitTermination()


def segment_users(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Segment users by their mean rating per title type."""
    clustering.segment_users(
        warehouse,
        warehouse["ratings"].read(),
        warehouse["catalog"].read(),
        args.k,
        args.seed,
    )
    return warehouse["user_segment_centroids"].read().orderBy("k", "cluster")


def cluster_titles(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Cluster non-deleted titles by type and synopsis topics."""
    clustering.cluster_titles(warehouse, warehouse["catalog"].read(), args.k, args.seed)
    return warehouse["title_cluster_centroids"].read().orderBy("cluster")


def cluster(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Cluster the rows returned by a SELECT query."""
    df = warehouse.sql(args.select)
    clustering.cluster_rows(
        warehouse, args.into, df, args.features, args.k, args.codes, args.seed
    )
    return warehouse[f"{args.into}_centroids"].read().orderBy("cluster")


def elbow(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Score candidate cluster counts on held-out rows from a SELECT query."""
    df = with_codes(warehouse.sql(args.select), args.codes)
    features = coded(args.features, args.codes)
    return elbow_scores(df, features, args.key, args.k, args.folds, args.seed)


def _add_text_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--select",
        default="SELECT * FROM catalog",
        help="rows with anime_id and the text column",
    )
    parser.add_argument("--column", default="synopsis", help="the text column")
    add_stop_words_option(parser)


def _add_feature_options(parser: ArgumentParser) -> None:
    parser.add_argument("select")
    parser.add_argument("--features", nargs="+", required=True, metavar="COLUMN")
    parser.add_argument(
        "--codes",
        type=json.loads,
        default={},
        help='such as {"type": {"TV": 1, "Movie": 2}}',
    )
    add_seed_option(parser)
