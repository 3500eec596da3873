"""A run-length encoded Burrows-Wheeler transform (BWT) with suffix array samples at run boundaries.

This is the r-index of Gagie, Navarro and Prezza (2018). Its size is proportional to the number of
runs, which barely grows when text is repeated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillstar.llm.arrays import flag_group_starts


class Matches(NamedTuple):
    """Suffix pairs: those at ``positions[i]`` and ``partners[i]`` match for ``lengths[i]`` symbols."""

    positions: np.ndarray
    partners: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class RunLengthIndex:
    """Each BWT run's first row, that row's LF mapping, and its first and last suffix array values."""

    rows: np.ndarray
    landings: np.ndarray
    first_positions: np.ndarray
    last_positions: np.ndarray

    @classmethod
    def build(cls, text: np.ndarray, stride: int | None = None) -> "RunLengthIndex":
        """Build the index for a text that ends with a unique sentinel.

        If ``stride`` is set, runs are also split every ``stride`` text positions. Each split costs
        one sample and lets a long repeat be processed as short segments in parallel.
        """
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        run_starts = np.flatnonzero(
            flag_group_starts(bwt) | (suffix_array % (stride or len(text)) == 0)
        )
        run_lengths = np.diff(run_starts, append=len(text))
        symbol_order = _stable_sort_keys(
            bwt[run_starts].astype(np.int64), int(text.max()).bit_length()
        )[0]
        lf_rows = np.empty_like(run_starts)
        lf_rows[symbol_order] = (
            np.cumsum(run_lengths[symbol_order]) - run_lengths[symbol_order]
        )
        return cls(
            run_starts,
            lf_rows,
            suffix_array[run_starts],
            suffix_array[run_starts + run_lengths - 1],
        )

    def matching_statistics(
        self, text: np.ndarray, compare_limit: int
    ) -> Iterator[Matches]:
        """Yield each position's longest match among lexicographically smaller suffixes.

        The text is traversed backwards from all samples at once. Within a run, both suffixes are
        preceded by the same symbol, so the match extends by one. At the start of a run, the match
        resets to the last sample of that symbol's previous run. Text is compared only at these
        resets, for at most ``compare_limit`` symbols, so lengths that reach it are lower bounds.
        """
        order = np.argsort(self.landings, kind="stable")
        rows = self.landings[order]
        positions = (self.first_positions[order] - 1) % len(text)
        match_positions = (np.roll(self.last_positions[order], 1) - 1) % len(text)
        lengths = _common_prefix_lengths(
            text, positions, match_positions, compare_limit
        )
        while len(rows):
            yield Matches(positions, match_positions, lengths)
            run_indices = np.searchsorted(self.rows, rows, "right") - 1
            run_offsets = rows - self.rows[run_indices]
            active = np.flatnonzero(run_offsets)
            rows = (self.landings[run_indices] + run_offsets)[active]
            positions = positions[active] - 1
            match_positions = match_positions[active] - 1
            lengths = lengths[active] + 1


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by generalized prefix doubling. The last symbol must be unique."""
    ranks = text.astype(np.int64)
    prefix_length = 1
    size = len(text)
    max_rank = int(ranks.max())
    while True:
        rank_bits = max(1, max_rank.bit_length())
        ranks_per_key = max(2, (63 - (size - 1).bit_length()) // rank_bits)
        keys = ranks.copy()
        for offset in range(
            prefix_length, ranks_per_key * prefix_length, prefix_length
        ):
            keys <<= rank_bits
            keys[: max(size - offset, 0)] |= ranks[offset:]
        order, keys = _stable_sort_keys(keys, ranks_per_key * rank_bits)
        sorted_ranks = np.cumsum(flag_group_starts(keys)) - 1
        max_rank = int(sorted_ranks[-1])
        prefix_length = ranks_per_key * prefix_length
        if max_rank == size - 1:
            return order
        ranks[order] = sorted_ranks


def _stable_sort_keys(keys: np.ndarray, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort keys of at most ``key_bits`` bits and return the sort indices and sorted keys."""
    index_bits = (len(keys) - 1).bit_length()
    if key_bits + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    # Sorting keys with their index packed into the low bits is several times faster than ``argsort``.
    packed = np.sort((keys << index_bits) | np.arange(len(keys)))
    return packed & ((1 << index_bits) - 1), packed >> index_bits


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, compare_limit: int
) -> np.ndarray:
    lengths = np.zeros(len(left), np.int64)
    active = np.flatnonzero(left != right)
    for offset in range(compare_limit):
        active = active[text[left[active] + offset] == text[right[active] + offset]]
        if not len(active):
            break
        lengths[active] = offset + 1
    return lengths
