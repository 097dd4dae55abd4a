"""Train a recommender, save it for serving, and evaluate it on new ratings."""

from __future__ import annotations

from dataclasses import asdict
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from tastemill.operators.factors.model import FactorModel, FactorSettings
from tastemill.operators.neighbours.model import NeighbourSettings
from tastemill.operators.ratings import (
    PAIR_KEY,
    filter_active_ratings,
    filter_rated_lines,
    aggregate_rating_pairs,
)
from tastemill.operators.sampling import holdout_split
from tastemill.operators.tuning import (
    Recommender,
    Settings,
    compute_holdout_scores,
    deserialize_settings,
)
from tastemill.runtime import materialize_scoped, materialize, run_concurrently
from tastemill.sources.warehouse import Warehouse

MODEL_TABLE = "recommender"


class TrainingResult(NamedTuple):
    """The saved model and the held-out ratings with their predictions."""

    model: Recommender
    held_out: DataFrame


def train_recommender(
    warehouse: Warehouse,
    ratings: DataFrame,
    settings: Settings,
    test_share: float = 0.2,
    split_seed: int | None = None,
    refit: bool = False,
    name: str = MODEL_TABLE,
) -> TrainingResult:
    """Train on a random split of the ratings, evaluate on the holdout set, and save the model for serving.

    Publishes the holdout error as ``<name>_error``. The evaluated model is saved unless ``refit`` is set, in which
    case a new model is trained on all ratings and saved instead.
    """
    dataset, key_cols = prepare_training_data(ratings, settings)
    split = holdout_split(dataset, key_cols, test_share, split_seed)
    if isinstance(settings, NeighbourSettings):
        # The neighbour search reads both subsets many times, so materialize the split to avoid recomputing it.
        split = materialize(split)
    eval_model = settings.fit(split.filter("subset = 'train'").drop("subset"))
    final_model = settings.fit(dataset) if refit else eval_model
    predictions = materialize_scoped(
        lambda: eval_model.predict(split.filter("subset = 'test'").drop("subset"))
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(
            f"{name}_error", compute_holdout_scores(predictions, eval_model.global_mean)
        ),
        lambda: save_recommender(warehouse, final_model, name),
    )
    return TrainingResult(final_model, predictions)


def prepare_training_data(
    ratings: DataFrame, settings: Settings
) -> tuple[DataFrame, list[str]]:
    """Return the materialized training data and its key columns. Neighbour models need repeated ratings averaged."""
    if isinstance(settings, NeighbourSettings):
        return materialize(aggregate_rating_pairs(ratings).drop("n_ratings")), PAIR_KEY
    return materialize(ratings), ["rating_id"]


def save_recommender(
    warehouse: Warehouse, model: Recommender, name: str = MODEL_TABLE, **metadata: Any
) -> DataFrame:
    """Publish all model parameters as a single table version, so readers never see a mix of two models."""
    family = "factors" if isinstance(model, FactorModel) else "neighbours"
    metadata |= {
        "family": family,
        "settings": asdict(model.settings),
        "global_mean": model.global_mean,
    }
    return warehouse.publish(name, model.parameters, **metadata)


def load_recommender(
    warehouse: Warehouse, name: str = MODEL_TABLE, version: int | None = None
) -> Recommender:
    """Load the latest saved model, or the given ``version``."""
    table = warehouse[name]
    commit = table.commit(version or table.version())
    parameters = table.read([commit])
    metadata = commit.facts
    if metadata["family"] == "factors":
        return FactorModel(
            deserialize_settings(FactorSettings, metadata["settings"]),
            metadata["global_mean"],
            parameters,
        )
    return deserialize_settings(NeighbourSettings, metadata["settings"]).fit(parameters)


def score_new_ratings(
    warehouse: Warehouse, model: FactorModel, lines: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Predict newly arrived ratings of active titles, and publish the daily error as ``new_ratings_error``."""
    predictions = materialize(
        model.predict(filter_active_ratings(filter_rated_lines(lines), catalog))
    )
    warehouse.publish(
        "new_ratings_error",
        compute_holdout_scores(predictions, model.global_mean, by=["file_date"]),
    )
    return predictions.drop("was_impossible")
