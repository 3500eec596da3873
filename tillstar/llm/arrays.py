"""Vectorised byte, word and rolling hash operations on batches of texts, for use on executors."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays can use up to 100 times the chunk size in memory.
CHUNK_BYTES = 1 << 19

_HASH_BASE = 0x9E3779B97F4A7C15
# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray | pa.Array
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray | pa.Array, sizes: np.ndarray) -> "Ragged":
        """Split ``values`` into consecutive rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def windows(self, width: int) -> "Ragged":
        """Return each row's sliding window offsets into ``values``; none if the row is too short."""
        counts = np.maximum(self.sizes - width + 1, 0)
        return Ragged.of_sizes(concat_ranges(self.bounds[:-1], counts), counts)

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert the rows to an Arrow binary array without copying the values."""
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``; an oversized text gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(end_offsets):
        limit = (end_offsets[start - 1] if start else 0) + max_bytes
        stop = max(start + 1, int(np.searchsorted(end_offsets, limit, "right")))
        yield slice(start, stop)
        start = stop


def as_byte_arrays(texts: pa.Array) -> Ragged:
    """Return a zero-copy byte view of non-null string or binary values."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def find_word_boundaries(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of word bytes and the word start offsets, splitting on ASCII whitespace."""
    data = texts.values
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    follows_boundary = np.concatenate([[True], ~is_word_byte])
    follows_boundary[texts.bounds] = True
    return is_word_byte, np.flatnonzero(is_word_byte & follows_boundary[:-1])


def split_words(texts: pa.Array) -> Ragged:
    """Split each text into words, stored in an Arrow binary array."""
    text_bytes = as_byte_arrays(texts)
    is_word_byte, starts = find_word_boundaries(text_bytes)
    word_bytes = text_bytes.values[is_word_byte]
    packed_starts = starts - np.searchsorted(np.flatnonzero(~is_word_byte), starts)
    words = Ragged(word_bytes, np.append(packed_starts, len(word_bytes)))
    return Ragged(words.to_binary(), np.searchsorted(starts, text_bytes.bounds))


def hash_words(texts: pa.Array) -> Ragged:
    """Compute a 64-bit hash of every word in each text."""
    words = split_words(texts)
    word_bytes = as_byte_arrays(words.values)
    return Ragged(
        span_hashes(word_bytes.values, word_bytes.bounds[:-1], word_bytes.sizes),
        words.bounds,
    )


def span_hashes(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute polynomial hashes of spans of ``values``, in O(1) per span using prefix sums."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        (values + np.uint64(1)) * _powers(_HASH_BASE, len(values)), out=prefix_sums[1:]
    )
    inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), len(values) + 1)
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of every sliding window of ``values`` by repeated doubling."""
    element_hashes = hashes = values * np.uint64(_MIX_MULTIPLIERS[0])
    span = 1
    for bit in bin(width)[3:]:
        hashes = (
            hashes[:-span] * np.uint64(pow(_HASH_BASE, span, 2**64)) + hashes[span:]
        )
        span = 2 * span
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_BASE) + element_hashes[span:]
            span = span + 1
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so each output bit depends on every input bit."""
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def random_uint64(seeds: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the 64-bit pseudorandom values at ``indices`` in each seed's stream."""
    return mix64(seeds + indices.astype(np.uint64) * np.uint64(_HASH_BASE))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    output_offsets = np.cumsum(lengths, dtype=np.int64) - lengths
    return np.repeat(starts - output_offsets, lengths) + np.arange(lengths.sum())


def flag_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any column."""
    is_group_start = np.zeros(len(columns[0]), bool)
    is_group_start[:1] = True
    for column in columns:
        is_group_start[1:] |= column[1:] != column[:-1]
    return is_group_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return transitions[::2], transitions[1::2]


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
