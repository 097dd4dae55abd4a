"""k-NN recommender: predicts a user's mean rating, adjusted by the most similar users' ratings of the title."""

from __future__ import annotations

from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame

from tastemill.operators.lists import ListRequests
from tastemill.operators.neighbours.candidates import PostingLists
from tastemill.operators.neighbours.index import NeighbourIndex
from tastemill.operators.neighbours.search import estimate_from_neighbours
from tastemill.operators.ratings import PAIR_KEY, RATING_SCALE
from tastemill.runtime import materialize


@dataclass(frozen=True)
class NeighbourSettings:
    """k-NN settings. With ``user_based=False``, a title's mean is adjusted by the user's ratings of similar titles.

    A neighbour needs at least ``min_support`` co-ratings. With fewer than ``min_k`` neighbours, the mean is used as is.
    """

    k: int = 40
    measure: str = "msd"
    user_based: bool = True
    min_k: int = 1
    scale: tuple[float, float] = RATING_SCALE
    min_support: int = 1

    def fit(self, ratings: DataFrame) -> NeighbourModel:
        """Index a stored table of ``(user_id, anime_id, rating)`` with one row per pair."""
        index = replace(
            NeighbourIndex.build(ratings, self.user_based), min_support=self.min_support
        )
        return NeighbourModel(self, index, ratings.select(*PAIR_KEY, "rating"))


@dataclass(frozen=True)
class NeighbourModel:
    """A fitted k-NN model. ``parameters`` holds the training ratings; similarities are computed on demand."""

    settings: NeighbourSettings
    index: NeighbourIndex
    parameters: DataFrame

    @property
    def global_mean(self) -> float | None:
        return self.index.global_mean

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``(user_id, anime_id, rating, estimate, n_neighbours, was_impossible)`` for each pair of a stored table."""
        k, measure, _, min_k, scale, _ = astuple(self.settings)
        return estimate_from_neighbours(
            self.index, pairs, [k], [measure], scale, [min_k]
        ).drop("measure", "k", "min_k")

    def recommend(
        self, requests: ListRequests, titles: DataFrame, seen: DataFrame
    ) -> DataFrame:
        """Return ``(list_id, user_id, place, anime_id, rating)`` for the top ``titles`` the user has not ``seen``.

        Builds provisional lists from a shortlist, then scores only the titles that could still enter them. The result
        is the same as scoring every title. Unknown users get no list, and unknown titles are never recommended.
        """

        def select_top_n(estimates: DataFrame) -> DataFrame:
            return requests.best(estimates.join(requests.rows, "user_id"))

        posting_lists = PostingLists.of(self.index, requests, titles, seen)
        initial_estimates = materialize(
            self.predict(materialize(posting_lists.shortlist()))
        )
        remaining_candidates = posting_lists.contenders(
            select_top_n(initial_estimates), self.settings.scale
        ).join(initial_estimates, PAIR_KEY, "left_anti")
        return select_top_n(
            initial_estimates.union(self.predict(materialize(remaining_candidates)))
        )
