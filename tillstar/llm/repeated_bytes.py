"""Byte-level suffix-array deduplication, with one run-length index per shard.

``passages`` routes all copies of a substring to the same shard, so shards are highly repetitive and
the index compresses them well. The index's matching statistics link the occurrences of each long
substring, and all but the first occurrence are removed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.llm.arrays import Ragged, as_byte_arrays
from tillstar.llm.passages import MatchConfig, remove_repeats
from tillstar.llm.run_length_index import RunLengthIndex

_STRIDE = 64


def remove_repeated_bytes(
    docs: DataFrame, window: int = 100, block: int = 4096, crowd: int = 256
) -> DataFrame:
    """Add ``n_bytes``, ``removed`` (spans of duplicate UTF-8 bytes) and ``kept_bytes`` columns.

    A byte is removed if it is part of a ``window``-byte substring that also starts earlier, either
    in a document with a smaller id or in the same document, including overlapping occurrences.
    Matching uses the original input. A removal can split a multi-byte character; use
    ``make_valid_utf8`` to convert the remaining bytes to text.

    Null text is treated as empty, and text shorter than ``window`` is kept. Rows with the same id
    and text count as one document and get the same result. Different texts sharing an id, including
    null, are separate documents ordered by hash. ``block`` and ``crowd`` limit shard size and do
    not affect the result.

    Texts are searched in full regardless of length. Input columns are preserved unless an output
    column has the same name. Empty input returns no rows.
    """
    config = MatchConfig(False, window, max(1, window * 2 // 5), block, crowd)
    return remove_repeats(docs, config, repeated_strings, "n_bytes removed kept_bytes")


def repeated_strings(passages: pa.Array, window: int) -> Ragged:
    """Flag each byte in each passage that starts a previously seen ``window``-byte substring."""
    passage_bytes = as_byte_arrays(passages)
    # End each passage with a unique sentinel so matches cannot cross passage boundaries.
    text = np.insert(
        passage_bytes.values.astype(np.int32),
        passage_bytes.bounds[1:],
        256 + np.arange(len(passages)),
    )
    index = RunLengthIndex.build(text, _STRIDE)

    offsets = np.arange(len(text))
    parents = offsets.copy()
    for positions, match_positions, lengths in index.matching_statistics(text, window):
        is_full_match = lengths >= window
        parents[positions[is_full_match]] = match_positions[is_full_match]

    # A substring's occurrences form one chain of parent links; pointer jumping finds its root.
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    first_seen = offsets.copy()
    np.minimum.at(first_seen, parents, offsets)
    return Ragged((first_seen[parents] < offsets)[text < 256], passage_bytes.bounds)
