"""Best-fit decreasing over a histogram of lengths, with a segment tree over remaining capacities (Ding et al., 2024).

Chunks of equal length are interchangeable, as are sequences with equal remaining capacity. Processing both in runs
gives the same packing as placing chunks one at a time, with time and space complexity that depend only on capacity.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple


class Run(NamedTuple):
    """Consecutively ranked chunks of equal ``length``, assigned to consecutive sequences ``per_sequence`` at a time."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class OpenSequences:
    """Segment tree of sequence id ranges keyed by remaining capacity. Each node counts the ranges in its interval."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, sequences: range) -> None:
        if free_space and sequences:
            self._by_room[free_space].append(sequences)
            self._count(free_space, 1)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a range of sequences with the smallest remaining capacity that fits ``length``, in logarithmic time."""
        node = self._leaves + length
        while not self._counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        free_space = node - self._leaves
        self._count(free_space, -1)
        return free_space, self._by_room[free_space].pop()

    def _count(self, free_space: int, delta: int) -> None:
        node = self._leaves + free_space
        while node:
            self._counts[node] += delta
            node //= 2


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Run]:
    """Pack ``counts[length]`` chunks of each length, ranked from 0 in descending order of length.

    Each length adds at most three sequence ranges, and filling a range at least halves its remaining capacity. This
    bounds the output at about ``3 * capacity * log2(capacity)`` runs, regardless of the number of chunks.
    """
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    open_sequences, runs = OpenSequences(capacity), []
    rank = n_sequences = 0
    for length, n_pending in sorted(counts.items(), reverse=True):
        while n_pending:
            new_sequences = range(
                n_sequences, n_sequences - (-n_pending // (capacity // length))
            )
            free_space, sequences = open_sequences.take_tightest(length) or (
                capacity,
                new_sequences,
            )
            # Once a sequence receives a chunk, it remains the best fit until no more chunks of this length fit.
            per_sequence = free_space // length
            n_placed = min(n_pending, len(sequences) * per_sequence)
            runs.append(
                Run(
                    length,
                    rank,
                    n_placed,
                    sequences.start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            n_filled, remainder = divmod(n_placed, per_sequence)
            n_used = n_filled + bool(remainder)
            open_sequences.add(free_space % length, sequences[:n_filled])
            open_sequences.add(
                free_space - remainder * length, sequences[n_filled:n_used]
            )
            open_sequences.add(free_space, sequences[n_used:])
            rank = rank + n_placed
            n_pending = n_pending - n_placed
            n_sequences = max(n_sequences, sequences.stop)
    return runs
