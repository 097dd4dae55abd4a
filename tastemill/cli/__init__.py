"""Command-line interface: ``tastemill WAREHOUSE COMMAND [options]``. Each command runs a job and prints its result."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tastemill.cli import analysing, loading, recommending
from tastemill.operators.constraints import ConstraintViolation
from tastemill.runtime import get_session
from tastemill.sources.drops import InvalidDropError
from tastemill.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if the input is invalid or missing."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tastemill").setLevel(logging.INFO)
    try:
        result = args.run(Warehouse(spark or get_session(), args.warehouse), args)
    except (InvalidDropError, ConstraintViolation, FileNotFoundError) as exc:
        print(f"tastemill: {exc}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(args.show, truncate=40)
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tastemill", description="Run a job on a warehouse of titles and ratings."
    )
    parser.add_argument(
        "warehouse",
        help="the warehouse's folder, on any file system that Spark can reach",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="how many result rows to print",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for module in (loading, analysing, recommending):
        module.add_commands(subparsers)
    return parser
