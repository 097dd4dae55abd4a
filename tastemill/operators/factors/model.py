"""Matrix factorisation recommender.

The penalty on an id grows with its number of ratings, as it does in standard gradient descent (Koren, Bell and
Volinsky, 2009), so regularisation values carry over from it. There is no learning rate to tune.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numeric import clip
from tastemill.operators.factors.in_task import ScoringConfig
from tastemill.operators.factors.least_squares import KIND_KEYS, RatingBlocks
from tastemill.operators.factors.search import recommend_top_unseen
from tastemill.operators.lists import ListRequests
from tastemill.operators.ratings import RATING_SCALE
from tastemill.operators.skew import lookup


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters.

    One iteration solves for all titles and then all users, so a few iterations match many epochs of gradient descent.
    """

    n_factors: int = 5
    regularisation: float = 0.08
    n_iterations: int = 8
    seed: int = 0
    scale: tuple[float, float] = RATING_SCALE

    def fit(self, ratings: DataFrame) -> FactorModel:
        """Train on ``(user_id, anime_id, rating)``."""
        return self.fit_blocks(RatingBlocks.of(ratings, self.n_factors))

    def fit_blocks(self, blocks: RatingBlocks) -> FactorModel:
        """Train like :meth:`fit` on ratings that are already partitioned into blocks."""
        parameters = blocks.factorise(
            self.n_factors, self.regularisation, self.n_iterations, self.seed
        )
        return FactorModel(self, blocks.global_mean, parameters)


@dataclass(frozen=True)
class FactorModel:
    """A trained matrix factorisation model.

    ``parameters`` holds ``(kind, id, n_ratings, global_mean, bias, factors)`` for each user and title in the training
    data.
    """

    settings: FactorSettings
    global_mean: float
    parameters: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``known_user``, ``known_title`` and ``estimate`` to each pair.

        Unknown ids get zero bias and factors, so ``was_impossible`` is always false.
        """
        terms = self._with_terms(
            self._with_terms(pairs, "user", "user_"), "title", "title_"
        )
        return terms.select(
            *pairs.columns,
            "known_user",
            "known_title",
            self._estimate(),
            F.expr("false AS was_impossible"),
        )

    def recommend(
        self, requests: ListRequests, titles: DataFrame, seen: DataFrame
    ) -> DataFrame:
        """Return the top ``titles`` each user has not ``seen``, as ``(list_id, user_id, place, anime_id, rating)``.

        Small request sets are broadcast and scored against every title in one pass. Large ones use the pruned search.
        """
        titles = titles.select("anime_id")
        if requests.few_users is not None:
            users = F.broadcast(self._with_terms(requests.rows, "user", "user_"))
            candidates = requests.unseen(
                self._with_terms(titles, "title", "title_"), seen
            )
            return requests.best(
                candidates.join(users, "user_id").select("*", self._estimate())
            )
        users = self._with_terms(requests.rows, "user").withColumn(
            "bias", F.col("bias") + self.global_mean
        )
        scoring = ScoringConfig(
            self.settings.n_factors, self.settings.scale, decimals=2
        )
        ranked = recommend_top_unseen(
            requests._replace(rows=users),
            self._with_terms(titles, "title"),
            seen,
            scoring,
        )
        return ranked.withColumnRenamed("score", "rating")

    def _with_terms(self, df: DataFrame, kind: str, prefix: str = "") -> DataFrame:
        """Add the bias and factors of each row's user or title, and whether it is known."""
        key = KIND_KEYS[kind]
        terms = self.parameters.filter(f"kind = '{kind}'").selectExpr(
            f"id AS {key}", "bias", "factors"
        )
        return lookup(df, terms, key, "left").selectExpr(
            *df.columns,
            f"bias IS NOT NULL AS known_{kind}",
            f"coalesce(bias, 0D) AS {prefix}bias",
            f"coalesce(factors, array_repeat(0D, {self.settings.n_factors})) AS {prefix}factors",
        )

    def _estimate(self) -> Column:
        products = (
            f"user_factors[{i}] * title_factors[{i}]"
            for i in range(self.settings.n_factors)
        )
        total = " + ".join(
            [f"{self.global_mean!r}D", "user_bias", "title_bias", *products]
        )
        return clip(F.expr(total), self.settings.scale).alias("estimate")
