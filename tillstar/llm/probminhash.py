"""Weighted word shingles, ProbMinHash signatures and exact probability Jaccard similarity.

Based on Ertl (2020): each shingle is a Poisson process whose rate is its weight, each arrival is
assigned to a random register, and each register stores the shingle with the earliest arrival. Two
texts collide in a register with probability equal to their probability Jaccard similarity (Moulton
and Jiang, 2018), which reduces to ordinary Jaccard similarity when no shingle is repeated.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.arrays import (
    Ragged,
    flag_group_starts,
    random_uint64,
    hash_words,
    concat_ranges,
    span_hashes,
)


class Shingles(NamedTuple):
    """Each text's distinct shingle hashes in ascending order, with their occurrence counts."""

    hashes: Ragged
    weights: np.ndarray

    def of_text(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and weights of the text at index ``row``."""
        row_slice = slice(*self.hashes.bounds[row : row + 2])
        return self.hashes.values[row_slice], self.weights[row_slice]


def weighted_shingles(texts: pa.Array, shingle_size: int) -> Shingles:
    """Count shingles of ``shingle_size`` lowercased words. A shorter or empty text is one shingle."""
    words = hash_words(pc.utf8_lower(texts))
    counts = np.maximum(words.sizes - shingle_size + 1, 1)
    lengths = np.repeat(np.minimum(words.sizes, shingle_size), counts)
    hashes = span_hashes(
        words.values, concat_ranges(words.bounds[:-1], counts), lengths
    )
    all_shingles = Ragged.of_sizes(hashes, counts)
    for start, end in zip(
        all_shingles.bounds.tolist(), all_shingles.bounds[1:].tolist()
    ):
        hashes[start:end].sort()
    group_starts = np.flatnonzero(flag_group_starts(hashes, all_shingles.row_numbers()))
    distinct_shingles = Ragged(
        hashes[group_starts], np.searchsorted(group_starts, all_shingles.bounds)
    )
    return Shingles(distinct_shingles, np.diff(group_starts, append=len(hashes)))


def compute_signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Return one signature row per text, holding the earliest-arriving shingle in each register.

    All processes advance together in batches that double in size. A process stops once its last
    arrival time reaches the maximum across its text's registers, so most shingles in a long text
    generate only one arrival.
    """
    n_texts = len(shingles.hashes.sizes)
    min_times = np.full(n_texts * n_registers, np.inf)
    signatures = np.zeros(n_texts * n_registers, np.uint64)
    seeds = shingles.hashes.values
    rates = shingles.weights
    text_indices = shingles.hashes.row_numbers()
    last_arrivals, n_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        batch_size = min(max(n_drawn, 1), n_registers)
        random_bits = random_uint64(
            seeds, np.arange(n_drawn, n_drawn + batch_size)[:, None]
        )
        uniform = ((random_bits >> np.uint64(24)).view(np.int64) + 0.5) / 2**40
        arrivals = -np.log(uniform) / rates
        arrivals[0] += last_arrivals
        np.cumsum(arrivals, axis=0, out=arrivals)
        slots = text_indices * n_registers + (
            (random_bits.view(np.int64) & (2**24 - 1)) * n_registers >> 24
        )

        np.minimum.at(min_times, slots.ravel(), arrivals.ravel())
        is_earliest = min_times[slots] == arrivals
        signatures[slots[is_earliest]] = np.broadcast_to(seeds, is_earliest.shape)[
            is_earliest
        ]

        active = np.flatnonzero(
            arrivals[-1]
            < min_times.reshape(n_texts, n_registers).max(axis=1)[text_indices]
        )
        seeds = seeds[active]
        rates = rates[active]
        text_indices = text_indices[active]
        last_arrivals = arrivals[-1, active]
        n_drawn = n_drawn + batch_size
    return signatures.reshape(n_texts, n_registers)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Return the sum of ``1 / sum_j max(x[j] / x[i], y[j] / y[i])`` over shared shingles i."""
    right_indices = np.minimum(np.searchsorted(right[0], left[0]), len(right[0]) - 1)
    is_shared = right[0][right_indices] == left[0]
    x = left[1][is_shared]
    y = right[1][right_indices[is_shared]]
    # When sorted by x / y, the maximum is the y term for j < i and the x term for j >= i.
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_terms = left[1].sum() - (np.cumsum(x) - x)
    y_terms = right[1].sum() - y.sum() + (np.cumsum(y) - y)
    return float((1 / (x_terms / x + y_terms / y)).sum())
