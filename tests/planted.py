"""Synthetic test data with a known structure that the models should recover."""

from __future__ import annotations

import random
import string

import numpy as np

THEMES = [
    [f"{stem}{letter}" for letter in string.ascii_lowercase[:20]]
    for stem in ("robot", "dragon", "pitch")
]


def make_themed_text(theme: int, seed: int, n_words: int = 30) -> str:
    """Generate random text from one of three disjoint theme vocabularies."""
    return " ".join(random.Random(seed).choices(THEMES[theme], k=n_words))


def make_low_rank_ratings(
    n_users: int = 150, n_titles: int = 60
) -> list[tuple[int, int, int, int]]:
    """``(rating_id, user_id, anime_id, rating)`` from biases and two factors. User ids go beyond 32 bits."""
    rng = np.random.default_rng(0)
    biases = rng.normal(0, 0.6, (n_users, 1)) + rng.normal(0, 0.6, n_titles)
    true_scores = (
        6 + biases + rng.normal(size=(n_users, 2)) @ rng.normal(size=(2, n_titles))
    )
    observed = np.argwhere(rng.random(true_scores.shape) < 0.5).tolist()
    ratings = true_scores.round().clip(1, 10).astype(int).tolist()
    return [
        (i, user * 2**32, anime_id, ratings[user][anime_id])
        for i, (user, anime_id) in enumerate(observed)
    ]


def make_themed_catalog(n_titles: int = 60) -> list[tuple]:
    """Generate catalog rows with theme ``anime_id % 3``. Title 0 is soft-deleted and title 1 has a lowercase type."""
    types_by_id = {
        anime_id: "tv" if anime_id == 1 else ("TV", "OVA")[anime_id % 2]
        for anime_id in range(n_titles)
    }
    return [
        (i, f"title {i}", "", title_type, 12, make_themed_text(i % 3, i), i == 0)
        for i, title_type in types_by_id.items()
    ]
