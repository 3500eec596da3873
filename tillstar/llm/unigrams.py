"""A unigram model, used as the baseline for language model scores."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm import corpus
from tillstar.llm.arrays import Ragged, as_byte_arrays, split_words
from tillstar.llm.staging import staging, stored
from tillstar.llm.tallies import ItemSplitter, count_items, sum_over_items


def score_by_unigrams(docs: DataFrame, is_training: Column, **options) -> DataFrame:
    """Add the columns of ``unigram_scores`` to every row."""
    return corpus.join_results(docs, unigram_scores(docs, is_training, **options))


def unigram_scores(
    docs: DataFrame,
    is_training: Column,
    smoothing: float = 0.1,
    broadcast_words: int = 1 << 18,
) -> DataFrame:
    """Score documents with an additively smoothed unigram model.

    Returns ``n_tokens, n_known, train_tokens, unigram_log10_probability`` per ``corpus.DOC_KEY``.

    Tokens are the ASCII-lowercased words plus an end-of-text token. Each is counted in the rows
    where ``is_training`` is true, with ``smoothing`` added, and all out-of-vocabulary tokens share
    one extra entry. A null or empty text has only the end token. Duplicate rows are all counted.
    """
    splitter = ItemSplitter(words_and_end, "binary")
    count = F.col("count")
    with staging(docs.sparkSession) as stage:
        word_counts = stage(count_items(docs, is_training, splitter), "word-counts")
        total, vocab_size = (
            word_counts.agg(F.sum(count), F.count_if(count > 0)).fillna(0).first()
        )
        value_cols = {
            "known": (count > 0).cast("double"),
            "log10": F.log10(
                (count + smoothing) / (total + smoothing * (vocab_size + 1))
            ),
        }
        lookup_df = word_counts.withColumns(value_cols)
        sums = sum_over_items(
            docs, lookup_df, list(value_cols), splitter, broadcast_words, stage
        )
        sums = stored(sums, "unigram-scores")

    return sums.select(
        *corpus.DOC_KEY,
        F.col("n_items").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        F.col("log10").alias("unigram_log10_probability"),
    )


def words_and_end(texts: pa.Array) -> Ragged:
    """Split each text into ASCII-lowercased words, followed by an empty end-of-text token."""
    words = split_words(pc.ascii_lower(texts))
    raw = as_byte_arrays(words.values)
    text_ends = words.bounds[1:]
    tokens = Ragged(raw.values, np.insert(raw.bounds, text_ends, raw.bounds[text_ends]))
    return Ragged.of_sizes(tokens.to_binary().cast(pa.binary()), words.sizes + 1)
