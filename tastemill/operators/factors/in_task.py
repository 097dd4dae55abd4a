"""Task-local part of the top-N search: scores a batch of users against a set of titles with NumPy and Arrow."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SCORES_PER_BATCH = 500_000

REQUEST_COLUMNS = ["list_id", "user_id", "n", "threshold", "bias", "factors"]
PICKS_FIELD = "picks array<struct<anime_id: bigint, score: double>>"
SCORED_SCHEMA = (
    "list_id bigint, user_id bigint, n int, threshold double, bias double, factors array<double>, "
    f"{PICKS_FIELD}, cells array<int>"
)


class ScoringConfig(NamedTuple):
    """A score is both biases plus the factors' dot product, clipped to ``scale`` and then rounded to ``decimals``."""

    n_factors: int
    scale: tuple[float, float] = (-math.inf, math.inf)
    decimals: int | None = None

    def clipped(self, raw_scores: np.ndarray) -> np.ndarray:
        """Clip scores for threshold comparison. If ``decimals`` is set, also round them to nine decimals."""
        bounded = np.clip(raw_scores, *self.scale)
        return bounded if self.decimals is None else np.floor(bounded * 1e9 + 0.5) / 1e9

    def final(self, raw_scores: np.ndarray) -> np.ndarray:
        """Return final scores, rounding half to even like :func:`tastemill.functions.numeric.round_two_decimals`."""
        if self.decimals is None:
            return self.clipped(raw_scores)
        return (
            np.rint(np.rint(self.clipped(raw_scores) * 1e9) / 10 ** (9 - self.decimals))
            / 10**self.decimals
        )

    @property
    def step(self) -> float:
        """A strict upper bound on the rounding error of a score."""
        return 1e-9 if self.decimals is None else 10.0**-self.decimals

    def matrix(self, vectors: pa.ChunkedArray) -> np.ndarray:
        return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), self.n_factors)


def select_top_titles(
    requests: pa.Table, titles: pa.Table, cells: pa.Table | None, scoring: ScoringConfig
) -> pa.Table:
    """Return each request's top titles (``picks``) and the candidate ``cells`` that may contain better ones.

    ``titles`` must be sorted by id. Titles in a request's ``seen`` are excluded. Once a request has ``n`` picks, its
    threshold is raised to just below the lowest of their scores.
    """
    ids = titles["anime_id"].to_numpy()
    # Pair each bias with a constant 1 in the other matrix, so a single matrix product includes both biases.
    title_terms = np.vstack(
        [
            scoring.matrix(titles["factors"]).T,
            titles["bias"].to_numpy(),
            np.ones(len(ids)),
        ]
    )
    batch_size = max(1, SCORES_PER_BATCH // max(len(ids), 1))
    results = []
    for start in range(0, max(len(requests), 1), batch_size):
        batch = requests.slice(start, batch_size).combine_chunks()
        n, threshold, bias = (
            batch[name].to_numpy() for name in ("n", "threshold", "bias")
        )
        factors = scoring.matrix(batch["factors"])
        raw_scores = np.column_stack([factors, np.ones(len(batch)), bias]) @ title_terms
        seen_ids, seen_rows = (
            pc.list_flatten(batch["seen"]).to_numpy(),
            pc.list_parent_indices(batch["seen"]).to_numpy(),
        )
        left, right = (
            np.searchsorted(ids, seen_ids, side) for side in ("left", "right")
        )
        raw_scores[seen_rows[left < right], left[left < right]] = -np.inf

        row, column, score = _top_n_per_row(raw_scores, n, threshold, scoring)
        n_picks = np.bincount(row, minlength=len(batch))
        full_rows = np.flatnonzero(n_picks == n)
        last_pick = np.cumsum(n_picks)[full_rows] - 1
        cutoff = np.full(len(batch), -np.inf)
        cutoff_id = np.zeros(len(batch), dtype=np.int64)
        cutoff[full_rows], cutoff_id[full_rows] = (
            score[last_pick],
            ids[column[last_pick]],
        )

        is_candidate = np.zeros((len(batch), 0), dtype=bool)
        cell_ids = np.zeros(0, dtype=np.int32)
        if cells is not None:
            upper_bound = _score_upper_bounds(factors, cells) + bias[:, None]
            cell_ids = cells["cell"].to_numpy()
            max_score = scoring.final(upper_bound)
            wins_ties = cells["anime_id"].to_numpy() < cutoff_id[:, None]
            is_candidate = (max_score > cutoff[:, None]) | (
                (max_score == cutoff[:, None]) & wins_ties
            )
            is_candidate &= scoring.clipped(upper_bound) >= threshold[:, None]

        columns = {name: batch[name] for name in REQUEST_COLUMNS}
        columns["threshold"] = np.maximum(threshold, cutoff - scoring.step)
        columns["picks"] = _to_list_array(
            n_picks,
            pa.StructArray.from_arrays([ids[column], score], ["anime_id", "score"]),
        )
        columns["cells"] = _to_list_array(
            is_candidate.sum(axis=1), cell_ids[np.nonzero(is_candidate)[1]]
        )
        results.append(pa.table(columns))
    return pa.concat_tables(results).combine_chunks()


def select_top_titles_in_cells(
    requests: pa.Table, titles: pa.Table, scoring: ScoringConfig
) -> pa.Table:
    """Return ``(list_id, user_id, n, picks)`` for each request with a qualifying title in its candidate ``cells``."""
    requests, titles, n = (
        requests.combine_chunks(),
        titles.sort_by("anime_id"),
        requests["n"].to_numpy(),
    )
    cells = requests["cells"].combine_chunks()
    parent_rows = pc.list_parent_indices(cells).to_numpy()
    cell_ids = cells.flatten().to_numpy()

    def keep_top_n(
        request_rows: np.ndarray, title_ids: np.ndarray, scores: np.ndarray
    ) -> list[np.ndarray]:
        order = np.lexsort((title_ids, -scores, request_rows))
        sorted_rows = request_rows[order]
        top_idx = order[
            np.arange(len(order)) - np.searchsorted(sorted_rows, sorted_rows)
            < n[sorted_rows]
        ]
        return [request_rows[top_idx], title_ids[top_idx], scores[top_idx]]

    candidates = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    for cell in np.intersect1d(cell_ids, titles["cell"].to_numpy()):
        rows = parent_rows[cell_ids == cell]
        cell_titles = titles.filter(pc.equal(titles["cell"], cell))
        picks = select_top_titles(
            requests.drop_columns("cells").take(rows), cell_titles, None, scoring
        )["picks"].combine_chunks()
        cell_candidates = (
            rows[pc.list_parent_indices(picks).to_numpy()],
            *picks.flatten().flatten(),
        )
        candidates = list(map(np.append, candidates, cell_candidates))
        if len(candidates[0]) > 2 * n.sum():
            candidates = keep_top_n(*candidates)
    request_rows, *pick_fields = keep_top_n(*candidates)
    matched_rows, n_picks = np.unique(request_rows, return_counts=True)
    picks = _to_list_array(
        n_picks, pa.StructArray.from_arrays(pick_fields, ["anime_id", "score"])
    )
    return (
        requests.select(["list_id", "user_id", "n"])
        .take(matched_rows)
        .append_column("picks", picks)
    )


def _top_n_per_row(
    raw_scores: np.ndarray, n: np.ndarray, threshold: np.ndarray, scoring: ScoringConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and score of each row's top ``n`` entries, ordered by descending score, then column."""
    cutoff = np.where(
        threshold - scoring.step > scoring.scale[0],
        threshold - scoring.step,
        np.finfo(float).min,
    )
    if (
        0 < (max_n := n.max(initial=0)) < raw_scores.shape[1]
        and np.count_nonzero(raw_scores >= cutoff[:, None]) > n.sum()
    ):
        # Only entries that could tie or beat the n-th best after clipping and rounding need sorting.
        tie_cutoff = (
            scoring.clipped(np.partition(raw_scores, -max_n, axis=1)[:, -max_n])
            - 2 * scoring.step
        )
        cutoff = np.where(
            tie_cutoff > scoring.scale[0], np.maximum(tie_cutoff, cutoff), cutoff
        )
    row, column = np.divmod(
        np.flatnonzero(raw_scores >= cutoff[:, None]), max(raw_scores.shape[1], 1)
    )
    meets_threshold = scoring.clipped(raw_scores[row, column]) >= threshold[row]
    row = row[meets_threshold]
    column = column[meets_threshold]
    score = scoring.final(raw_scores[row, column])
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    top_idx = np.lexsort((-score, row))[rank < n[row]]
    return row[top_idx], column[top_idx], score[top_idx]


def _score_upper_bounds(factors: np.ndarray, cells: pa.Table) -> np.ndarray:
    """Bound title bias plus dot product per user and cell, using the tighter of two bounds plus a rounding margin."""
    norm = np.linalg.norm(factors, axis=1, keepdims=True)
    norm_bound = cells["bias"].to_numpy() + norm * cells["norm"].to_numpy()
    potential_bound = cells["potential"].to_numpy() + norm**2 / 2
    return np.minimum(norm_bound, potential_bound) + 1e-9


def _to_list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
