"""Suffix array for one corpus shard, built and searched within a single task."""

from __future__ import annotations

import numpy as np


class SuffixArray:
    """Suffixes of ``symbols`` in sorted ``order``. Symbols must be non-negative and end with a unique sentinel."""

    def __init__(self, symbols: np.ndarray, order: np.ndarray | None = None):
        self.symbols = symbols
        self.order = _sorted_suffixes(symbols) if order is None else order

    def find(
        self, pattern: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each ``pattern[start : start + length]``, return the range of ``order`` whose suffixes have that prefix.

        Narrows all ranges at once with a vectorized binary search, one symbol at a time.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        active = np.arange(len(starts))
        for depth in range(lengths.max(initial=0)):
            active = active[(lengths[active] > depth) & (low[active] < high[active])]
            targets = pattern[starts[active] + depth]
            low[active] = self._first_at_least(
                targets, depth, low[active], high[active]
            )
            high[active] = self._first_at_least(
                targets + 1, depth, low[active], high[active]
            )
        return low, high

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[is_below]], high[active[~is_below]] = (
                middle[is_below] + 1,
                middle[~is_below],
            )
            active = active[low[active] < high[active]]
        return low


def _sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes (Larsson and Sadakane, 2007)."""
    n = len(symbols)
    bits_per_symbol = max(int(symbols.max()).bit_length(), 1)
    depth = min(63 // bits_per_symbol, n)
    keys = np.zeros(n, np.int64)
    for offset in range(depth):
        keys <<= bits_per_symbol
        keys[: n - offset] |= symbols[offset:]

    order = np.arange(n)
    ranks = np.empty(n, np.int64)
    tied = np.arange(n)
    while len(tied):
        sort_indices = np.argsort(keys)
        order[tied], keys = order[tied[sort_indices]], keys[sort_indices]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[order[tied]] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        keys = ranks[order[tied]] * n + ranks[order[tied] + depth]
        depth *= 2
    return order


class LcpIndex:
    """Index for longest common prefix (LCP) queries of up to ``longest`` symbols, in O(log ``longest``) steps.

    Level ``k`` assigns an integer rank to every substring of ``2**k`` symbols (Karp, Miller and Rosenberg, 1972).
    """

    def __init__(self, symbols: np.ndarray, longest: int):
        self._levels = [np.unique(symbols, return_inverse=True)[1].astype(np.int32)]
        for level in range(int(longest).bit_length() - 1):
            ranks = self._levels[-1].astype(np.int64)
            pair_keys = ranks * len(ranks) + np.roll(ranks, -(1 << level))
            self._levels.append(
                np.unique(pair_keys, return_inverse=True)[1].astype(np.int32)
            )

    def lengths(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes. The two suffixes must differ before either ends."""
        lengths = np.zeros(len(first), np.int64)
        for level, ranks in reversed(list(enumerate(self._levels))):
            lengths += (ranks[first + lengths] == ranks[second + lengths]) * (
                1 << level
            )
        return lengths
