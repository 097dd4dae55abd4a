"""Options shared across CLI commands."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators.corpus import english_stop_words
from tastemill.sources.warehouse import Warehouse

Command = Callable[[Warehouse, Namespace], DataFrame | None]


def add_command(subparsers, handler: Command) -> ArgumentParser:
    """Register a subcommand named after ``handler``, using its docstring as the help text."""
    parser = subparsers.add_parser(
        handler.__name__.replace("_", "-"),
        help=handler.__doc__,
        description=handler.__doc__,
    )
    parser.set_defaults(run=handler)
    return parser


def add_seed_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--seed",
        type=int,
        default=0,
        help="the same seed and data give the same result",
    )


def add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument("folder", help="where the files land")
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute' (default: take what is there and stop)",
    )


def add_stop_words_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--stop-words",
        metavar="PARQUET",
        help="a table with the column word (default: English)",
    )


def stop_words(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        spark.read.parquet(args.stop_words)
        if args.stop_words
        else english_stop_words(spark)
    )
