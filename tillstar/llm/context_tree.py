"""Language model scoring with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is modelled as eight binary decisions, each with a context tree over the preceding bytes.
A node holds the Krichevsky-Trofimov (KT) estimate for the bits seen in its context and is weighted
equally against its children, which mixes all context depths. The trees are fitted on the training
rows and then frozen, so scores do not depend on document order.

The trees are stored as tables with one row per node and built level by level. A node has at most
256 children, so no step is skewed and the model size can scale with the corpus.
"""

import math
from functools import partial, reduce
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm import corpus
from tillstar.llm.arrays import Ragged, as_byte_arrays, concat_ranges
from tillstar.llm.staging import Stage, force_shuffle_join, staging, stored
from tillstar.llm.tallies import ItemSplitter, count_items, sum_over_items

# This byte never occurs in UTF-8, so it serves as both start padding and end-of-text marker.
BOUNDARY = 0xFF
DEPTH, MAX_DEPTH = 4, 6
MAX_BROADCAST_NGRAMS = 1 << 20


def score_by_context_tree(
    docs: DataFrame,
    is_training: Column,
    depth: int = DEPTH,
    broadcast_grams: int = MAX_BROADCAST_NGRAMS,
) -> DataFrame:
    """Add the ``context_tree_scores`` columns to every row, including rows with a null id.

    Texts are scored without truncation. Input columns are preserved unless an added column has the
    same name. Empty input produces an empty result.
    """
    return corpus.join_results(
        docs, context_tree_scores(docs, is_training, depth, broadcast_grams)
    )


def context_tree_scores(
    docs: DataFrame,
    is_training: Column,
    depth: int = DEPTH,
    broadcast_grams: int = MAX_BROADCAST_NGRAMS,
) -> DataFrame:
    """Compute ``log10_probability`` and ``bits_per_byte`` for each ``corpus.DOC_KEY``.

    The model uses contexts of up to ``depth`` bytes and is fitted on the rows where ``is_training``
    is true, including duplicates. Training rows are also scored, and score somewhat better than
    unseen rows. The end-of-text marker counts as a byte, so null or empty text is scored on that
    marker alone. With no training rows, every byte costs eight bits.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}, not {depth}")
    splitter = ItemSplitter(partial(byte_grams, depth=depth), "long")
    with staging(docs.sparkSession) as stage:
        ngram_counts = stage(count_items(docs, is_training, splitter), "byte-grams")
        log_probs = stage(
            ngram_log_probabilities(ngram_counts, depth, stage), "gram-probabilities"
        )
        doc_totals = sum_over_items(
            docs, log_probs, ["log_probability"], splitter, broadcast_grams, stage
        )
        doc_totals = stored(doc_totals, "context-tree-scores")

    return doc_totals.select(
        *corpus.DOC_KEY,
        (F.col("log_probability") / math.log(10)).alias("log10_probability"),
        (-F.col("log_probability") / math.log(2) / F.col("n_items")).alias(
            "bits_per_byte"
        ),
    )


def byte_grams(texts: pa.Array, depth: int) -> Ragged:
    """Return an integer-encoded n-gram for each byte and each end-of-text marker.

    The low eight bits hold the current byte, and the higher bits hold the preceding context.
    """
    text_bytes = as_byte_arrays(texts)
    padded = np.insert(text_bytes.values, np.repeat(text_bytes.bounds, 8), BOUNDARY)
    windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=(1,)).astype(np.int64)
    start_offsets = text_bytes.bounds[:-1] + 8 * np.arange(len(texts)) + 1
    ngrams = windows[concat_ranges(start_offsets, text_bytes.sizes + 1)] & _ngram_mask(
        depth
    )
    return Ragged.of_sizes(pa.array(ngrams), text_bytes.sizes + 1)


def ngram_log_probabilities(
    ngram_counts: DataFrame, depth: int, stage: Stage
) -> DataFrame:
    """Compute the natural ``log_probability`` of each n-gram's last byte given its context.

    A node id is encoded like an n-gram whose last byte is a 1 bit followed by the bits decided so
    far, so dropping the highest byte of an id gives the parent id.
    """
    decisions = ngram_counts.select(
        "item", "count", "uses", F.inline(F.array(*map(_node_and_next_bit, range(8))))
    )
    ones = F.col("count") * F.col("bit")
    nodes = decisions.groupBy("node").agg(
        F.sum(F.col("count") - ones).alias("zeros"),
        F.sum(ones).alias("ones"),
        F.lit(None).cast("double").alias("by_children"),
    )

    levels = []
    for level in range(depth, -1, -1):
        levels.append(stage(_with_weighted_probabilities(nodes), "context-nodes"))
        children = levels[-1].groupBy(
            F.col("node").bitwiseAND(_ngram_mask(level - 1)).alias("node")
        )
        nodes = children.agg(
            F.sum("zeros").alias("zeros"),
            F.sum("ones").alias("ones"),
            F.sum("log_weighted").alias("by_children"),
        )

    predictions = None
    for level, nodes in enumerate(reversed(levels)):
        predictions = _mix_level_predictions(nodes, predictions, level)
    bit_prob = F.when(F.col("bit") == 1, F.col("one")).otherwise(F.col("zero"))
    by_ngram = decisions.join(force_shuffle_join(predictions), "node").groupBy(
        "item", "uses"
    )
    return by_ngram.agg(F.sum(F.log(bit_prob)).alias("log_probability"))


def _ngram_mask(depth: int) -> int:
    return (1 << 8 * (depth + 1)) - 1


def _node_and_next_bit(decided: int) -> Column:
    """Return the ``node`` id and next ``bit`` after ``decided`` bits of an n-gram's last byte."""
    byte = F.col("item").bitwiseAND(0xFF)
    node = F.col("item") - byte + F.shiftright(byte + 0x100, 8 - decided)
    return F.struct(
        node.alias("node"), F.shiftright(byte, 7 - decided).bitwiseAND(1).alias("bit")
    )


def _with_weighted_probabilities(nodes: DataFrame) -> DataFrame:
    """Add each node's ``log_weighted`` probability and posterior KT estimate weight (``trust``)."""
    zeros = F.col("zeros")
    ones = F.col("ones")
    log_kt = F.col("own")
    log_beta = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
    )
    nodes = nodes.withColumn("own", log_beta - math.log(math.pi))

    log_children = F.col("by_children")
    log_mixture = (
        F.greatest(log_kt, log_children)
        + F.log1p(F.exp(-F.abs(log_kt - log_children)))
        - math.log(2)
    )
    return nodes.select(
        "node",
        "zeros",
        "ones",
        F.coalesce(log_mixture, log_kt).alias("log_weighted"),
        F.coalesce(1 / (1 + F.exp(log_children - log_kt)), F.lit(1.0)).alias("trust"),
    )


def _mix_level_predictions(
    nodes: DataFrame, parents: DataFrame | None, level: int
) -> DataFrame:
    """Accumulate the ``zero`` and ``one`` probabilities from the root down to this level.

    The ``left`` column holds the mixture weight remaining for deeper levels.
    """
    if parents is None:
        nodes = nodes.withColumns(
            {"zero": F.lit(0.0), "one": F.lit(0.0), "left": F.lit(1.0)}
        )
    else:
        parent_id = F.col("node").bitwiseAND(_ngram_mask(level - 1))
        parents = force_shuffle_join(parents.withColumnRenamed("node", "parent"))
        nodes = nodes.join(parents, parent_id == F.col("parent"))
    weight_per_count = (
        F.col("left") * F.col("trust") / (F.col("zeros") + F.col("ones") + 1)
    )
    return nodes.select(
        "node",
        (F.col("zero") + weight_per_count * (F.col("zeros") + 0.5)).alias("zero"),
        (F.col("one") + weight_per_count * (F.col("ones") + 0.5)).alias("one"),
        (F.col("left") * (1 - F.col("trust"))).alias("left"),
    )


def _log_gamma(value: Column) -> Column:
    """Approximate log-gamma using Stirling's series, shifted by 8 for ten-digit accuracy."""
    x = value + 8
    series = (1 / 12 - (1 / 360 - 1 / 1260 / (x * x)) / (x * x)) / x
    rising_factorial = reduce(mul, (value + i for i in range(8)))
    return (
        (x - 0.5) * F.log(x)
        - x
        + math.log(2 * math.pi) / 2
        + series
        - F.log(rising_factorial)
    )
