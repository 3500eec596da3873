"""Best-fit decreasing bin packing over a histogram of piece lengths.

Pieces of equal length are interchangeable, as are sequences with equal free space, so the
algorithm assigns whole ranges at once. Run time and plan size depend only on the sequence length,
and the result is the same as placing each piece individually.
"""

from collections import deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of equal-length pieces to consecutive sequences.

    Starting from ``first_piece``, every sequence receives ``each`` pieces at ``offset``.
    """

    length: int
    first_piece: int
    first_sequence: int
    sequences: int
    each: int
    offset: int


class OpenSequences:
    """Ranges of partially filled sequences, indexed by free space using a segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._any_below = [False] * (2 * self._leaves)
        self._runs: list[deque[range]] = [deque() for _ in range(capacity + 1)]

    def put(self, free_space: int, sequences: range) -> None:
        """Add a range of sequences with the given free space, ignoring full sequences."""
        if free_space and sequences:
            self._runs[free_space].append(sequences)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best fit for ``length`` as ``(free_space, sequences)``, or None if none fits."""
        node = self._leaves + length
        while not self._any_below[node]:
            while node % 2:
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._any_below[2 * node] else 2 * node + 1
        free_space = node - self._leaves
        sequences = self._runs[free_space].popleft()
        self._refresh(free_space)
        return free_space, sequences

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._any_below[node] = bool(self._runs[free_space])
        while node := node // 2:
            self._any_below[node] = (
                self._any_below[2 * node] or self._any_below[2 * node + 1]
            )


def best_fit_decreasing(
    counts_by_length: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield placements for all pieces. Sequences and the pieces of each length are zero-indexed."""
    open_sequences = OpenSequences(capacity)
    n_opened = 0
    for length, n_pieces in sorted(counts_by_length.items(), reverse=True):
        n_placed = 0
        while n_remaining := n_pieces - n_placed:
            if best_fit := open_sequences.take_tightest(length):
                free_space, candidates = best_fit
            else:
                free_space = capacity
                candidates = range(
                    n_opened, n_opened + max(1, n_remaining // (capacity // length))
                )
                n_opened = candidates.stop
            # Once a sequence receives a piece, it remains the best fit until no more pieces fit.
            per_sequence = min(free_space // length, n_remaining)
            assigned = candidates[: n_remaining // per_sequence]
            yield Placement(
                length,
                n_placed,
                assigned.start,
                len(assigned),
                per_sequence,
                capacity - free_space,
            )
            open_sequences.put(free_space - per_sequence * length, assigned)
            open_sequences.put(free_space, candidates[len(assigned) :])
            n_placed += per_sequence * len(assigned)
