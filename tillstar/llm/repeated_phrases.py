"""Word-level substring deduplication, with sharded Aho-Corasick automata.

Each shard identifies its repeated phrases and compiles them into an automaton. Every document is
streamed, in corpus order, through the automata of the shards that ``passages`` routes it to, which
are the only ones it can match. This finds every occurrence, and all but the first are removed.
"""

from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.arrays import Ragged, span_hashes, split_words
from tillstar.llm.passages import MatchConfig, remove_repeats


def remove_repeated_phrases(
    docs: DataFrame, window: int = 20, block: int = 512, crowd: int = 256
) -> DataFrame:
    """Add ``n_words``, ``removed`` (spans of duplicate words) and ``kept_text`` columns.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is part of a ``window``-word phrase that also starts earlier, either in a document with a smaller
    id or in the same document. Matching uses the original input. ``kept_text`` preserves formatting.

    Null text is treated as empty, and text shorter than ``window`` is kept. Rows with the same id
    and text count as one document and get the same result. Different texts sharing an id, including
    null, are separate documents ordered by hash. ``block`` and ``crowd`` limit shard size and do
    not affect the result.

    Texts are searched in full regardless of length. Input columns are preserved unless an output
    column has the same name. Empty input returns no rows.
    """
    config = MatchConfig(True, window, max(1, window * 2 // 5), block, crowd)
    deduplicated_df = remove_repeats(
        docs, config, repeated_phrases, "n_words removed kept_text"
    )
    return deduplicated_df.withColumn("kept_text", F.col("kept_text").cast("string"))


def repeated_phrases(passages: pa.Array, window: int) -> Ragged:
    """Flag each word in each passage that starts a previously seen ``window``-word phrase."""
    words = split_words(passages)
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    starts = words.windows(window).values
    hashes = span_hashes(word_ids.astype(np.uint64), starts, window)
    _, group_ids, group_sizes = np.unique(
        hashes, return_inverse=True, return_counts=True
    )

    stream = tuple(word_ids.tolist())
    first_seen = np.full(len(word_ids), -1)
    pending = np.flatnonzero(group_sizes[group_ids] > 1)
    # Extra iterations are only needed to resolve hash collisions.
    while len(pending):
        automaton = ahocorasick.Automaton(
            ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE
        )
        first_indices = np.sort(np.unique(group_ids[pending], return_index=True)[1])
        for start in starts[pending[first_indices]].tolist():
            automaton.add_word(stream[start : start + window], start)
        automaton.make_automaton()
        matches = np.fromiter(chain.from_iterable(automaton.iter(stream)), np.int64)
        first_seen[matches[::2] - window + 1] = matches[1::2]
        pending = pending[first_seen[starts[pending]] < 0]

    # Matches that cross a passage boundary are not in ``starts``, so they are excluded.
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts] = (first_seen[starts] >= 0) & (first_seen[starts] < starts)
    return Ragged(is_repeated, words.bounds)
