"""Cross-validation and grid search for both recommenders.

Both take a materialized ratings table with a 1-based ``fold`` (see :func:`sampling.assign_random_folds`) and
return one row of scores per candidate and fold. Unknown users and titles are included in the error. Small fits
run concurrently, and each fit's intermediate data is released as soon as it has been scored.
"""

from __future__ import annotations

import time
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from functools import partial, reduce
from itertools import product
from operator import and_, attrgetter
from typing import Any, NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.numeric import round_nine_decimals
from tastemill.operators.factors.least_squares import RatingBlocks
from tastemill.operators.factors.model import FactorModel, FactorSettings
from tastemill.operators.neighbours.index import NeighbourIndex
from tastemill.operators.neighbours.model import NeighbourModel, NeighbourSettings
from tastemill.operators.neighbours.search import estimate_from_neighbours
from tastemill.operators.neighbours.similarity import DEFAULT_MEASURES
from tastemill.runtime import (
    concurrently,
    collect_and_cleanup,
    scratch_scope,
    small_frame,
)

T = TypeVar("T")
Settings = FactorSettings | NeighbourSettings
Recommender = FactorModel | NeighbourModel
MODEL_FAMILIES = {"knn": NeighbourSettings, "mf": FactorSettings}

MAX_CONCURRENT_FITS = 6
# A single large fit saturates the cluster, so running several concurrently would only increase disk usage.
MAX_CONCURRENT_RATINGS = 24_000_000
SCORE_SCHEMA = (
    "fold int, n_test bigint, n_impossible bigint, mean_only_rmse double, rmse double, "
    "fit_seconds double, test_seconds double"
)
_PARAMETER_TYPES = {
    bool: "boolean",
    int: "int",
    float: "double",
    str: "string",
    tuple: "array<double>",
}


class ParamGrid(NamedTuple):
    """Hyperparameter grid over all combinations of ``values``, with the remaining parameters taken from ``base``."""

    base: Settings
    values: Mapping[str, Sequence]

    def candidates(self) -> list[Settings]:
        """Return the distinct candidate settings, with the first parameter varying slowest."""
        if unknown := set(self.values) - set(asdict(self.base)):
            raise ValueError(
                f"unknown parameters {sorted(unknown)}; choose from {list(asdict(self.base))}"
            )
        overrides = (
            dict(zip(self.values, combination, strict=True))
            for combination in product(*self.values.values())
        )
        return list(
            dict.fromkeys(
                deserialize_settings(type(self.base), asdict(self.base) | override)
                for override in overrides
            )
        )

    def schema(self) -> list[str]:
        return [
            f"{name} {_PARAMETER_TYPES[type(getattr(type(self.base), name))]}"
            for name in self.values
        ]


NEIGHBOUR_GRID = ParamGrid(
    NeighbourSettings(), {"k": range(5, 101, 5), "measure": DEFAULT_MEASURES}
)
FACTOR_GRID = ParamGrid(
    FactorSettings(), {"n_factors": (5, 10, 15), "regularisation": (0.02, 0.08)}
)


def deserialize_settings(family: type[Settings], values: Mapping[str, Any]) -> Settings:
    """Build model settings from JSON-decoded values."""
    return family(**{**values, "scale": tuple(values["scale"])})


def cross_validate(
    ratings: DataFrame,
    n_folds: int,
    settings: Settings,
    at_once: int = MAX_CONCURRENT_FITS,
) -> DataFrame:
    """Score one candidate per fold. Higher concurrency (``at_once``) is faster but inflates the recorded timings."""

    def score_fold(fold: int) -> tuple:
        train, test = _split_by_fold(ratings, fold)
        return fold, *_fit_and_score(lambda: settings.fit(train), test)

    rows = concurrently(
        ratings.sparkSession,
        score_fold,
        range(1, n_folds + 1),
        get_fit_parallelism(ratings, at_once),
    )
    return small_frame(ratings.sparkSession, rows, SCORE_SCHEMA).filter("n_test > 0")


def run_grid_search(ratings: DataFrame, n_folds: int, grid: ParamGrid) -> DataFrame:
    """Cross-validate the grid and return scores with each ``candidate`` ID and its parameter values.

    Candidates share computation, and its recorded timings, where possible. One neighbour search is reused for every
    ``k``, ``min_k`` and measure, and one set of rating blocks is reused for all factor models in a fold.
    """
    is_knn = isinstance(grid.base, NeighbourSettings)
    at_once = get_fit_parallelism(ratings)
    score_group = (
        _score_neighbours
        if is_knn
        else partial(_score_factors, at_once=max(1, at_once // n_folds))
    )
    group_key = (
        attrgetter("user_based", "scale", "min_support") if is_knn else lambda _: None
    )
    groups: dict[Any, dict[int, Settings]] = defaultdict(dict)
    for candidate_id, settings in enumerate(grid.candidates()):
        groups[group_key(settings)][candidate_id] = settings

    def score_trial(trial: tuple[int, dict[int, Settings]]) -> list[tuple]:
        fold, group = trial
        with scratch_scope():
            scores = score_group(*_split_by_fold(ratings, fold), group)
        return [
            (i, *(getattr(group[i], name) for name in grid.values), fold, *metrics)
            for i, metrics in scores.items()
        ]

    trials = product(range(1, n_folds + 1), groups.values())
    rows = [
        row
        for rows in concurrently(ratings.sparkSession, score_trial, trials, at_once)
        for row in rows
    ]
    schema = ", ".join(["candidate int", *grid.schema(), SCORE_SCHEMA])
    return small_frame(ratings.sparkSession, rows, schema).filter("n_test > 0")


def get_fit_parallelism(
    ratings: DataFrame, max_parallelism: int = MAX_CONCURRENT_FITS
) -> int:
    """Return how many models can be fitted concurrently on a materialized ratings table."""
    return max(
        1, min(max_parallelism, MAX_CONCURRENT_RATINGS // max(1, ratings.count()))
    )


def compute_holdout_scores(
    predictions: DataFrame, training_mean: float | None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_test``, ``n_impossible``, the RMSE of a training-mean baseline, and the model's ``rmse``."""
    return _scores_from_sums(_aggregate_errors(predictions, training_mean, by), by)


def rank_candidates(scores: DataFrame, parameters: Sequence[str]) -> DataFrame:
    """Return ``(*parameters, n_rated, mean_rmse, is_best)``. Parameter values break RMSE ties at nine decimals."""
    means = scores.groupBy(*parameters).agg(
        F.expr("sum(n_test) AS n_rated"), F.expr("avg(rmse) AS mean_rmse")
    )
    # There is one row per candidate, so the unpartitioned windows here and below are small.
    rank = F.row_number().over(
        Window.orderBy(round_nine_decimals(F.col("mean_rmse")), *parameters)
    )
    return means.withColumn("is_best", rank == 1)


def on_curve(parameter: str, parameters: Sequence[str]) -> Column:
    """Return whether a ranked candidate matches the best one on every parameter other than ``parameter``."""
    best = {
        name: F.max(F.when(F.col("is_best"), F.col(name))).over(Window.partitionBy())
        for name in parameters
    }
    return reduce(
        and_,
        (F.col(name) == best[name] for name in parameters if name != parameter),
        F.lit(True),
    )


def error_curves(ranked: DataFrame, parameters: Sequence[str]) -> DataFrame:
    """Return ``(parameter, setting, mean_rmse, is_best)``, varying each parameter with the others at their best."""
    flagged = ranked.withColumns(
        {f"on_{name}": on_curve(name, parameters) for name in parameters}
    )
    stack_args = ", ".join(
        f"'{name}', string({name}), on_{name}" for name in parameters
    )
    curves = flagged.selectExpr(
        f"stack({len(parameters)}, {stack_args}) AS (parameter, setting, on_curve)", "*"
    )
    return curves.filter("on_curve").select(
        "parameter", "setting", "mean_rmse", "is_best"
    )


def _aggregate_errors(
    predictions: DataFrame, training_mean: float | None, by: Sequence[str]
) -> DataFrame:
    """Compute partial aggregates for :func:`compute_holdout_scores`. They are additive across prediction batches."""
    errors = {
        "mean_only_rmse": F.col("rating") - F.lit(training_mean),
        "rmse": F.expr("rating - estimate"),
    }
    return predictions.groupBy(*by).agg(
        F.expr("count(*) AS n_test"),
        F.expr("count_if(was_impossible) AS n_impossible"),
        *(
            F.sum(error * error).alias(f"{name}_squares")
            for name, error in errors.items()
        ),
        *(F.count(error).alias(f"{name}_count") for name, error in errors.items()),
    )


def _scores_from_sums(sums: DataFrame, by: Sequence[str]) -> DataFrame:
    return sums.groupBy(*by).agg(
        *(
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in ("n_test", "n_impossible")
        ),
        *(
            F.expr(
                f"sqrt(try_divide(sum({name}_squares), sum({name}_count))) AS {name}"
            )
            for name in ("mean_only_rmse", "rmse")
        ),
    )


def _score_neighbours(
    train: DataFrame, test: DataFrame, group: Mapping[int, NeighbourSettings]
) -> dict[int, tuple]:
    candidate_ids = {
        (settings.k, settings.measure, settings.min_k): i
        for i, settings in group.items()
    }
    ks, measures, min_ks = (
        sorted(set(values)) for values in zip(*candidate_ids, strict=True)
    )
    shared_settings = next(iter(group.values()))
    by = ["k", "measure", "min_k"]

    def score_all(index: NeighbourIndex) -> list:
        aggregate = partial(_aggregate_errors, training_mean=index.global_mean, by=by)
        return collect_and_cleanup(
            _scores_from_sums(
                estimate_from_neighbours(
                    index, test, ks, measures, shared_settings.scale, min_ks, aggregate
                ),
                by,
            )
        )

    index, fit_seconds = _run_timed(lambda: shared_settings.fit(train).index)
    rows, test_seconds = _run_timed(lambda: score_all(index))
    return {
        candidate_ids[row[:3]]: (*row[3:], fit_seconds, test_seconds) for row in rows
    }


def _score_factors(
    train: DataFrame, test: DataFrame, group: Mapping[int, FactorSettings], at_once: int
) -> dict[int, tuple]:
    blocks, layout_seconds = _run_timed(
        lambda: RatingBlocks.of(
            train, max(settings.n_factors for settings in group.values())
        )
    )

    def score_candidate(settings: FactorSettings) -> tuple:
        *scores, fit_seconds, test_seconds = _fit_and_score(
            lambda: settings.fit_blocks(blocks), test
        )
        return *scores, layout_seconds + fit_seconds, test_seconds

    return dict(
        zip(
            group,
            concurrently(train.sparkSession, score_candidate, group.values(), at_once),
            strict=True,
        )
    )


def _split_by_fold(ratings: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    return ratings.filter(f"fold != {fold}"), ratings.filter(f"fold = {fold}")


def _fit_and_score(fit: Callable[[], Recommender], test: DataFrame) -> tuple:
    """Fit a model and return its :func:`compute_holdout_scores` metrics, fit time and test time."""
    with scratch_scope():
        model, fit_seconds = _run_timed(fit)
        scores, test_seconds = _run_timed(
            lambda: collect_and_cleanup(
                compute_holdout_scores(model.predict(test), model.global_mean)
            )[0]
        )
    return *scores, fit_seconds, test_seconds


def _run_timed(func: Callable[[], T]) -> tuple[T, float]:
    start_time = time.perf_counter()
    return func(), time.perf_counter() - start_time
