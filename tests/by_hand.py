"""Naive single-machine reference implementations for checking the library's results on small inputs."""

from __future__ import annotations

import csv
import io
import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date
from itertools import groupby
from statistics import correlation, fmean

import numpy as np

from tastemill.functions.cleaning import MISSING_MARKERS


def parse_csv_records(
    content: str, columns: Sequence[str]
) -> list[list[str | None] | None] | None:
    """Select ``columns`` from each record (``None`` if it has extra fields). Return ``None`` if a column is missing."""
    header, *records = [
        row
        for row in csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        if row
    ] or [[]]
    if not set(columns) <= set(header):
        return None

    def select_fields(record: list[str]) -> list[str | None]:
        fields = [(record + [""] * len(header))[header.index(name)] for name in columns]
        return [None if field in MISSING_MARKERS else field for field in fields]

    return [
        select_fields(record) if len(record) <= len(header) else None
        for record in records
    ]


def file_date(key: str, stem: str) -> date | None:
    match = re.search(rf"/{stem}_([0-9]{{4}})-([0-9]{{2}})-([0-9]{{2}})\.csv\Z", key)
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def number(text: str | None, bits: int, pattern: str = r"-?[0-9]+(\.0)?") -> int | None:
    value = (
        int(text.removesuffix(".0")) if text and re.fullmatch(pattern, text) else None
    )
    return (
        value
        if value is not None and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def tokens(text: str, stop_words: Iterable[str]) -> list[str]:
    decomposed = unicodedata.normalize("NFD", re.sub("[,.!?]", "", text.lower()))
    unaccented = unicodedata.normalize(
        "NFC",
        "".join(char for char in decomposed if unicodedata.category(char) != "Mn"),
    )
    words = [
        "".join(chars)
        for is_word, chars in groupby(
            unaccented, lambda char: char.isalpha() or char == "_"
        )
        if is_word
    ]
    return [
        word
        for word in words
        if 2 <= len(word) <= 15 and word[0] != "_" and word not in stop_words
    ]


def run_lloyd(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the final centroids and each point's zero-based cluster label."""
    labels = None
    for _ in range(300):
        previous_labels, labels = labels, squared_distances(points, centroids).round(
            9
        ).argmin(axis=1)
        centroids = np.array(
            [
                points[labels == i].mean(0) if i in labels else c
                for i, c in enumerate(centroids)
            ]
        )
        if np.array_equal(previous_labels, labels):
            break
    return centroids, labels


def fit_kmeans_with_restarts(points: np.ndarray, k: int) -> np.ndarray:
    """Return the lowest-cost centroids from ten randomly initialised k-means runs."""
    rng = np.random.default_rng(0)
    runs = [
        run_lloyd(points, rng.choice(points, k, replace=False))[0] for _ in range(10)
    ]
    return min(runs, key=lambda centroids: kmeans_cost(points, centroids))


def cross_validate_cost(points: np.ndarray, k: int, n_folds: int = 3) -> float:
    folds = np.array_split(np.arange(len(points)), n_folds)
    return fmean(
        kmeans_cost(
            points[fold], fit_kmeans_with_restarts(np.delete(points, fold, axis=0), k)
        )
        for fold in folds
    )


def kmeans_cost(points: np.ndarray, centroids: np.ndarray) -> float:
    return squared_distances(points, centroids).min(axis=1).sum()


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.square(points[:, None, :] - centroids).sum(axis=2)


class BruteForceNeighbours:
    """Nearest-neighbour model over ``(subject, via, rating)`` tuples that compares all pairs of subjects."""

    def __init__(self, ratings: Sequence[tuple[int, int, float]], min_support: int = 1):
        self.rated = defaultdict(dict)
        self.min_support = min_support
        for subject, via, rating in ratings:
            self.rated[subject][via] = rating
        self.means = {
            subject: fmean(subject_ratings.values())
            for subject, subject_ratings in self.rated.items()
        }
        self.vias = {via for _, via, _ in ratings}
        self.overall = fmean(rating for *_, rating in ratings)

    def nearest(self, subject: int, measure: str) -> list[tuple[int, int, float]]:
        """Return ``(neighbour, n_common, similarity)`` tuples in descending order of similarity."""
        neighbours = []
        for other, other_ratings in self.rated.items():
            co_ratings = [
                (x, other_ratings[via])
                for via, x in self.rated.get(subject, {}).items()
                if via in other_ratings
            ]
            if co_ratings and other != subject:
                similarity = (
                    self.similarity(co_ratings, measure)
                    if len(co_ratings) >= self.min_support
                    else 0.0
                )
                neighbours.append((other, len(co_ratings), round(similarity, 9)))
        return sorted(neighbours, key=lambda entry: (-entry[2], entry[0]))

    def estimate(
        self, subject: int, via: int, measure: str, k: int
    ) -> tuple[float, int, bool]:
        """Predict a rating and return ``(estimate, n_neighbours, was_impossible)``."""
        if subject not in self.means or via not in self.vias:
            return self.overall, 0, True
        neighbours = [
            (other, s)
            for other, _, s in self.nearest(subject, measure)
            if via in self.rated[other] and s > 0
        ]
        deviations = [
            self.rated[other][via] - self.means[other] for other, _ in neighbours[:k]
        ]
        weighted_deviation = (
            fmean(deviations, [s for _, s in neighbours[:k]]) if neighbours else 0
        )
        return (
            float(min(max(self.means[subject] + weighted_deviation, 1), 10)),
            len(deviations),
            False,
        )

    @staticmethod
    def similarity(co_ratings: Sequence[tuple[float, float]], measure: str) -> float:
        if measure == "msd":
            return 1 / (1 + fmean((x - y) ** 2 for x, y in co_ratings))
        if measure == "pearson":
            xs, ys = zip(*co_ratings, strict=True)
            return correlation(xs, ys) if len({*xs}) > 1 and len({*ys}) > 1 else 0.0
        norm_product = math.sqrt(
            sum(x * x for x, _ in co_ratings) * sum(y * y for _, y in co_ratings)
        )
        return sum(x * y for x, y in co_ratings) / norm_product if norm_product else 0.0
