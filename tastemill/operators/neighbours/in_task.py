"""Task-local step of the neighbour search: reduce one block's queries and rater lists to the nearest neighbours.

See :mod:`tastemill.operators.neighbours.blocks` for the contents of the two input tables.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.operators.neighbours.similarity import MEASURES

NEAREST_SCHEMA = "subject bigint, measure string, place int, neighbour bigint, n_common bigint, similarity double"
OFFSETS_SCHEMA = (
    "subject bigint, via bigint, rating double, mean double, degree bigint, "
    "measure string, n_found int, offsets array<double>"
)

# Process query subjects in batches to keep the intermediate arrays small.
RATERS_PER_BATCH = 50_000
CELLS_PER_BATCH = 1 << 24

BILLION = 10**9
CLOSED = -1


def nearest(
    asks: pa.Table,
    lists: pa.Table,
    hubs: Sequence[int],
    k: int,
    measures: Sequence[str],
    min_support: int,
) -> pa.Table:
    """Return the ``k`` nearest neighbours, with one row per query, measure and neighbour."""
    tables = []
    for result in _BlockSearch(asks, lists, hubs, k, measures, min_support).search():
        columns = {
            "subject": result.questions["subject"].take(result.question),
            "measure": pa.repeat(result.measure, len(result.question)),
            "place": result.place.astype(np.int32),
            "neighbour": result.neighbour,
            "n_common": result.n_common,
            "similarity": result.similarity,
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


def offsets(
    asks: pa.Table,
    lists: pa.Table,
    hubs: Sequence[int],
    ks: Sequence[int],
    measures: Sequence[str],
    min_support: int,
) -> pa.Table:
    """Return the neighbours' weighted mean deviation for each k in ascending ``ks``, one row per query and measure."""
    tables = []
    for result in _BlockSearch(
        asks, lists, hubs, ks[-1], measures, min_support
    ).search():
        n_queries, weight = len(result.questions), np.maximum(result.similarity, 0)
        # Bin each neighbour under the smallest k that includes it; the cumulative sum adds it to every larger k.
        bin_idx = result.question * len(ks) + np.searchsorted(ks, result.place)
        weighted_sum, total_weight = (
            np.bincount(bin_idx, values, n_queries * len(ks))
            .reshape(n_queries, len(ks))
            .cumsum(axis=1)
            for values in (weight * result.deviation, weight)
        )
        means = np.divide(
            weighted_sum,
            total_weight,
            out=np.zeros(total_weight.shape),
            where=total_weight > 0,
        )
        columns = {
            name: result.questions[name]
            for name in ("subject", "via", "rating", "mean", "degree")
        }
        columns["measure"] = pa.repeat(result.measure, n_queries)
        columns["n_found"] = np.bincount(
            result.question[weight > 0], minlength=n_queries
        ).astype(np.int32)
        columns["offsets"] = pa.FixedSizeListArray.from_arrays(
            means.ravel(), len(ks)
        ).cast(pa.list_(pa.float64()))
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


class _NearestNeighbours(NamedTuple):
    """Results for a batch of queries and one measure, as arrays with one entry per neighbour, most similar first."""

    questions: pa.Table
    measure: str
    question: np.ndarray
    place: np.ndarray
    neighbour: np.ndarray
    n_common: np.ndarray
    similarity: np.ndarray
    deviation: np.ndarray


class _RaterSpans(NamedTuple):
    """Queries or query subjects' ratings, each with the index range of its via's raters in the block's lists.

    An open query has an empty span. Its ``opening`` is the index of its hub, or the hub count if it accepts any via.
    """

    asker: np.ndarray
    rating: np.ndarray
    start: np.ndarray
    length: np.ndarray
    opening: np.ndarray

    def take(self, selection: np.ndarray | slice) -> _RaterSpans:
        return _RaterSpans(*(column[selection] for column in self))


class _CoRatings(NamedTuple):
    """Both subjects' ratings, with one entry per ``pair`` index and shared via."""

    pair: np.ndarray
    ours: np.ndarray
    theirs: np.ndarray

    @classmethod
    def on_hubs(
        cls,
        pairs: np.ndarray,
        subject_ratings: np.ndarray,
        neighbour_ratings: np.ndarray,
    ) -> _CoRatings:
        """Build co-ratings from matrices with one row per hub and one column per pair, where NaN means unrated."""
        co_rated = np.flatnonzero(~np.isnan(subject_ratings + neighbour_ratings))
        return cls(
            np.tile(pairs, len(subject_ratings))[co_rated],
            subject_ratings.take(co_rated),
            neighbour_ratings.take(co_rated),
        )

    def billionths(
        self, measure: str, pairs: np.ndarray, n_common: np.ndarray, min_support: int
    ) -> np.ndarray:
        """Return similarities as nine-decimal fixed-point integers. Each pair must share at least one via."""
        terms, formula = MEASURES[measure]
        sums = (
            np.bincount(self.pair, term)[pairs]
            for term in terms(self.ours, self.theirs)
        )
        return np.floor(formula(n_common, *sums) * BILLION + 0.5).astype(np.int64) * (
            n_common >= min_support
        )


class _RaterLists:
    """A block's rater lists, flattened in via order.

    Each *entry* has a ``rating`` and a ``neighbour`` index. Indexes are zero-based and follow id order, so they also
    serve as tie-breakers. They index into ``ids``, ``means`` and the hub ratings in ``hubs``. Raters that appear in no
    list flagged ``described`` cannot be candidates for any query, so they are filtered out.
    """

    def __init__(self, lists: pa.Table, hub_columns: Sequence[str]):
        sizes = pc.list_value_length(lists["raters"]).to_numpy()
        self._vias = lists["via"].to_numpy()
        self._bounds = np.append(0, np.cumsum(sizes))
        entries = pa.Table.from_struct_array(lists["raters"].chunk(0).flatten())
        self.rating = entries["rating"].to_numpy()
        self.neighbour = _dense_ranks(entries["subject"].to_numpy())

        candidate_entries = np.arange(len(entries), dtype=np.int32)[
            np.repeat(lists["described"].to_numpy(), sizes)
        ]
        entry_by_rater = np.full(self.neighbour.max(initial=-1) + 1, -1, np.int32)
        entry_by_rater[self.neighbour[candidate_entries]] = candidate_entries
        if not (is_candidate := entry_by_rater >= 0).all():
            valid_idx = np.flatnonzero(is_candidate[self.neighbour])
            self._bounds, self.rating = (
                np.searchsorted(valid_idx, self._bounds),
                self.rating[valid_idx],
            )
            self.neighbour, entry_by_rater = (
                np.cumsum(is_candidate, dtype=np.int32) - 1
            )[self.neighbour[valid_idx]], entry_by_rater[is_candidate]
        self.ids, self.means = (
            entries[name].to_numpy()[entry_by_rater] for name in ("subject", "mean")
        )
        # One row per ``opening`` value, with the rating of each eligible neighbour and NaN for the rest.
        self.by_opening = np.zeros((len(hub_columns) + 1, len(self.ids)))
        self.hubs = self.by_opening[:-1]
        for ratings, name in zip(self.hubs, hub_columns, strict=True):
            ratings[:] = entries[name].to_numpy()[entry_by_rater]

    def spans(self, vias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and entry count of each via."""
        start, stop = (
            self._bounds[np.searchsorted(self._vias, vias, side)]
            for side in ("left", "right")
        )
        return start, stop - start


class _QuerySubjects:
    """A block's query subjects, indexed from 0.

    Holds their ``ids``, hub ratings (``hubs``), non-hub ratings (``own``), the number of rater entries that those
    non-hub ratings join to (``reach``), and their queries (``questions``).
    """

    def __init__(
        self,
        asks: pa.Table,
        hubs: Sequence[int],
        hub_columns: Sequence[str],
        raters: _RaterLists,
    ):
        # Sort subjects with identical hub ratings together so they reuse the cached ranking of hub raters.
        asks = asks.sort_by([(name, "ascending") for name in (*hub_columns, "subject")])
        subject = asks["subject"].to_numpy()
        is_first = np.append(True, subject[1:] != subject[:-1])
        self.ids = subject[is_first]
        self.hubs = _to_matrix(asks, hub_columns)[:, is_first]

        hub_idx = (
            pc.index_in(asks["via"], pa.array([*hubs, None], pa.int64()))
            .fill_null(CLOSED)
            .to_numpy()
        )
        start, length = raters.spans(asks["via"].fill_null(0).to_numpy())
        spans = _RaterSpans(
            np.cumsum(is_first) - 1,
            asks["rating"].to_numpy(),
            start,
            length * (hub_idx == CLOSED),
            hub_idx,
        )
        is_query = asks["asked"].to_numpy()
        self.own = spans.take(~is_query)
        self.questions = spans.take(is_query)
        self.question_table = asks.filter(is_query)
        self.reach = np.bincount(self.own.asker, self.own.length, len(self.ids)).astype(
            np.int64
        )


class _HubClasses(NamedTuple):
    """Hub raters grouped into classes with identical hub ratings, each with a ``start`` and ``size`` in ``members``."""

    members: np.ndarray
    start: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, members: np.ndarray, hubs: np.ndarray) -> _HubClasses:
        # Compare bit patterns so that NaNs (unrated hubs) are equal too.
        rating_bits = hubs.take(members, axis=1).view(np.int64)
        order = np.lexsort([members, *rating_bits])
        is_first = np.ones(len(members), bool)
        is_first[1:] = np.diff(rating_bits[:, order]).any(axis=0)
        start = np.flatnonzero(is_first)
        return cls(members[order], start, np.diff(start, append=len(members)))


class _Candidates(NamedTuple):
    """Candidate neighbours for each query, with their ratings of the queried via."""

    question: np.ndarray
    neighbour: np.ndarray
    rating: np.ndarray


class _BlockSearch:
    """Search one block: generate each query's candidates, score them against its subject, and keep the top k."""

    def __init__(
        self,
        asks: pa.Table,
        lists: pa.Table,
        hubs: Sequence[int],
        k: int,
        measures: Sequence[str],
        min_support: int,
    ):
        hub_columns = [f"hub_{i}" for i in range(len(hubs))]
        self.raters = _RaterLists(lists, hub_columns)
        self.askers = _QuerySubjects(asks, hubs, hub_columns, self.raters)
        self.k, self.measures, self.min_support, self.width = (
            k,
            measures,
            min_support,
            len(self.raters.ids),
        )
        _, hub_entries = _expand_spans(
            *self.raters.spans(np.array(hubs[:1], dtype=np.int64))
        )
        self.classes = _HubClasses.of(
            self.raters.neighbour[hub_entries], self.raters.hubs
        )
        self.ranked_by_hubs = lru_cache(maxsize=16)(self._ranked_by_hubs)
        self.unmet = np.ones(self.width, bool)
        # Reusable lookup table that maps each (query subject, neighbour) cell in a batch to a pair index.
        self.askers_at_once = min(
            len(self.askers.ids), max(1, CELLS_PER_BATCH // (self.width + 1))
        )
        self.pair_in_cell = np.full(
            self.askers_at_once * self.width, -1, dtype=np.int32
        )

    def search(self) -> Iterator[_NearestNeighbours]:
        subject_ratings = self.askers.own
        queries = self.askers.questions
        n_subjects = len(self.askers.ids)
        cost = self.askers.reach + np.bincount(
            queries.asker, queries.length + self.k, n_subjects
        )
        batch_ids = (
            np.cumsum(cost) // RATERS_PER_BATCH
            + np.arange(n_subjects) // self.askers_at_once
        )
        for bounds in pairwise(
            [*np.unique(batch_ids, return_index=True)[1], n_subjects]
        ):
            rating_slice, query_slice = (
                slice(*np.searchsorted(spans.asker, bounds))
                for spans in (subject_ratings, queries)
            )
            yield from self._answer(
                subject_ratings.take(rating_slice),
                queries.take(query_slice),
                self.askers.question_table[query_slice],
            )

    def _answer(
        self, subject_ratings: _RaterSpans, queries: _RaterSpans, query_table: pa.Table
    ) -> Iterator[_NearestNeighbours]:
        # Join on via: each match pairs a query subject's rating with a rater entry for the same via.
        rating_idx, entry_idx = _expand_spans(
            subject_ratings.start, subject_ratings.length
        )
        co_raters = self.raters.neighbour[entry_idx]
        open_candidates = self._open_candidates(
            queries, subject_ratings.asker[rating_idx], co_raters
        )
        query_idx, neighbour, rating = map(
            np.append, open_candidates, self._closed_candidates(queries)
        )
        subject = queries.asker[query_idx]

        pair, match_pair = self._number_pairs(
            self._first_cell(queries.asker)[query_idx] + neighbour,
            self._first_cell(subject_ratings.asker)[rating_idx] + co_raters,
        )
        valid_matches = np.flatnonzero(match_pair >= 0)
        unique_pairs = np.flatnonzero(pair == np.arange(len(pair)))
        non_hub_co_ratings = _CoRatings(
            match_pair[valid_matches],
            subject_ratings.rating[rating_idx[valid_matches]],
            self.raters.rating[entry_idx[valid_matches]],
        )
        hub_co_ratings = _CoRatings.on_hubs(
            unique_pairs,
            self.askers.hubs.take(subject[unique_pairs], axis=1),
            self.raters.hubs.take(neighbour[unique_pairs], axis=1),
        )
        co_ratings = _CoRatings(*map(np.append, non_hub_co_ratings, hub_co_ratings))
        n_common = np.bincount(co_ratings.pair, minlength=len(pair))[pair]

        eligible = np.flatnonzero(
            (n_common > 0) & (self.raters.ids[neighbour] != self.askers.ids[subject])
        )
        for measure in self.measures:
            scores = co_ratings.billionths(
                measure, pair[eligible], n_common[eligible], self.min_support
            )
            top_k, rank = _first_k(
                query_idx[eligible], scores, neighbour[eligible], self.k
            )
            selected = eligible[top_k]
            yield _NearestNeighbours(
                query_table,
                measure,
                query_idx[selected],
                rank,
                self.raters.ids[neighbour[selected]],
                n_common[selected],
                scores[top_k] / BILLION,
                rating[selected] - self.raters.means[neighbour[selected]],
            )

    def _closed_candidates(self, queries: _RaterSpans) -> _Candidates:
        """Return the raters of each closed query's via."""
        query_idx, entry_idx = _expand_spans(queries.start, queries.length)
        return _Candidates(
            query_idx, self.raters.neighbour[entry_idx], self.raters.rating[entry_idx]
        )

    def _open_candidates(
        self, queries: _RaterSpans, match_subjects: np.ndarray, co_raters: np.ndarray
    ) -> _Candidates:
        """Return all non-hub co-raters and the top k + 1 others by hub similarity, as one may be the query subject."""
        subjects = self.askers
        open_queries = np.flatnonzero(queries.opening != CLOSED)
        open_subjects = queries.asker[open_queries]
        starts = np.searchsorted(match_subjects, open_subjects)
        has_hub_rating = ~np.isnan(subjects.hubs[:, open_subjects]).all(axis=0)
        span_idx, match_idx = _expand_spans(starts, subjects.reach[open_subjects])
        keys = [open_queries[span_idx] * self.width + co_raters[match_idx]]
        for query_idx, subject, start in zip(
            open_queries[has_hub_rating],
            open_subjects[has_hub_rating],
            starts[has_hub_rating],
            strict=True,
        ):
            subject_co_raters = co_raters[start : start + subjects.reach[subject]]
            self.unmet[subject_co_raters] = False
            for measure in self.measures:
                ranked = self.ranked_by_hubs(
                    subjects.hubs[:, subject].tobytes(),
                    queries.opening[query_idx],
                    measure,
                )
                top_ranked = ranked[: len(subject_co_raters) + self.k + 1]
                keys.append(
                    query_idx * self.width
                    + top_ranked[self.unmet[top_ranked]][: self.k + 1]
                )
            self.unmet[subject_co_raters] = True
        keys = np.sort(np.concatenate(keys))
        query_idx, neighbour = np.divmod(
            keys[np.diff(keys, prepend=-1) > 0], self.width
        )
        rating = self.raters.by_opening[queries.opening[query_idx], neighbour]
        eligible = np.flatnonzero(~np.isnan(rating))
        return _Candidates(query_idx[eligible], neighbour[eligible], rating[eligible])

    def _ranked_by_hubs(
        self, hub_rating_bytes: bytes, opening: int, measure: str
    ) -> np.ndarray:
        """Rank the hub raters eligible for ``opening`` by their similarity over hub ratings only."""
        members, start, size = self.classes
        subject_ratings = np.frombuffer(hub_rating_bytes)[:, None].repeat(
            len(start), axis=1
        )
        co_ratings = _CoRatings.on_hubs(
            np.arange(len(start)),
            subject_ratings,
            self.raters.hubs.take(members[start], axis=1),
        )
        n_common = np.bincount(co_ratings.pair, minlength=len(start))
        eligible = np.flatnonzero(
            (n_common > 0) & ~np.isnan(self.raters.by_opening[opening, members[start]])
        )
        scores = co_ratings.billionths(
            measure, eligible, n_common[eligible], self.min_support
        )
        class_idx, member_idx = _expand_spans(start[eligible], size[eligible])
        return np.sort((-scores << 32)[class_idx] + members[member_idx]) & (1 << 32) - 1

    def _first_cell(self, asker: np.ndarray) -> np.ndarray:
        return asker % self.askers_at_once * self.width

    def _number_pairs(
        self, candidate_cells: np.ndarray, match_cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each candidate and match to the index of its cell's representative candidate, or -1 if there is none."""
        self.pair_in_cell[candidate_cells] = np.arange(len(candidate_cells))
        pair_indexes = (
            self.pair_in_cell[candidate_cells],
            self.pair_in_cell[match_cells],
        )
        self.pair_in_cell[candidate_cells] = -1
        return pair_indexes


def _to_matrix(rows: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Return a matrix with one row per selected column, converting nulls to NaN."""
    return np.array([rows[name].to_numpy() for name in columns]).reshape(
        len(columns), len(rows)
    )


def _dense_ranks(ids: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each id."""
    index_bits = len(ids).bit_length()
    min_id = int(ids.min(initial=0))
    if (int(ids.max(initial=0)) - min_id) << index_bits < 2**63:
        # Sorting values is much faster than argsort, so pack each id's index into its low bits.
        order = (ids - min_id) << index_bits
        order |= np.arange(len(ids))
        order.sort()
        order &= (1 << index_bits) - 1
    else:
        order = np.argsort(ids)
    order = order.astype(np.int32)
    sorted_ids = ids[order]
    ranks = np.zeros(len(ids), np.int32)
    ranks[order[1:]] = np.cumsum(sorted_ids[1:] != sorted_ids[:-1], dtype=np.int32)
    return ranks


def _expand_spans(
    start: np.ndarray, length: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the span index and absolute position of every element in the given spans."""
    span_idx = np.repeat(np.arange(len(start)), length)
    return (
        span_idx,
        np.arange(len(span_idx)) + (start - np.cumsum(length) + length)[span_idx],
    )


def _first_k(
    group: np.ndarray, billionths: np.ndarray, tie_break: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes and one-based ranks of the top ``k`` entries by similarity in each group."""
    counts = np.bincount(group)
    tie_break_range = int(tie_break.max(initial=0)) + 1
    sort_key = group * (2 * BILLION + 1) + (BILLION - billionths)
    # Sorting on one integer key is much faster than on two, so combine them when they fit in an int64.
    fits_int64 = len(counts) * (2 * BILLION + 1) * tie_break_range < 2**63
    order = (
        np.argsort(sort_key * tie_break_range + tie_break)
        if fits_int64
        else np.lexsort((tie_break, sort_key))
    )
    starts = np.cumsum(counts) - counts
    group_idx, position = _expand_spans(starts, np.minimum(counts, k))
    return order[position], position - starts[group_idx] + 1
