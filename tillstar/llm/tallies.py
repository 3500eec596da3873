"""Word and n-gram counts over a corpus, and per-document sums of per-item values.

Item frequencies are heavily skewed and their cardinality is unbounded, so counts are
pre-aggregated in each task before the shuffle. For the sums, a bounded number of the most frequent
items is broadcast, which covers most occurrences and every hot key; the remaining items are
shuffle-joined to the full lookup table.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm import corpus
from tillstar.llm.arrays import Ragged, iter_chunk_slices
from tillstar.llm.staging import Stage, force_shuffle_join

_ITEMS_PER_TASK = 1 << 20
_MAX_BROADCAST_ITEM_LENGTH = 64


@dataclass(frozen=True)
class ItemSplitter:
    """A function that splits texts into an Arrow array of items, and the items' SQL type."""

    cut: Callable[[pa.Array], Ragged]
    kind: str


def count_items(
    docs: DataFrame, is_training: Column, splitter: ItemSplitter
) -> DataFrame:
    """Count each ``item`` in the training rows (``count``) and in all rows (``uses``)."""
    texts = docs.select(
        corpus.text().alias("text"), is_training.eqNullSafe(True).alias("trains")
    )
    partials = texts.mapInArrow(
        partial(tally_items, cut=splitter.cut),
        f"item {splitter.kind}, count long, uses long",
    )
    return partials.groupBy("item").agg(
        *(F.sum(name).alias(name) for name in ("count", "uses"))
    )


def tally_items(
    batches: Iterator[pa.RecordBatch], cut: Callable[[pa.Array], Ragged]
) -> Iterator[pa.RecordBatch]:
    """Yield partial item counts, flushing the buffer when merging no longer keeps it small."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by("item", use_threads=False)
        sums = groups.aggregate([("count", "sum"), ("uses", "sum")])
        return sums.rename_columns({"count_sum": "count", "uses_sum": "uses"})

    buffer: list[pa.Table] = []
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            items = cut(batch["text"][chunk])
            encoded = items.values.dictionary_encode()
            codes, n_unique = encoded.indices.to_numpy(), len(encoded.dictionary)
            is_train = np.repeat(
                batch["trains"][chunk].to_numpy(zero_copy_only=False), items.sizes
            )
            count, uses = (
                np.bincount(ids, minlength=n_unique) for ids in (codes[is_train], codes)
            )
            buffer.append(
                pa.table({"item": encoded.dictionary, "count": count, "uses": uses})
            )
            if sum(map(len, buffer)) > _ITEMS_PER_TASK:
                buffer = [merge_counts(buffer)]
                if len(buffer[0]) > _ITEMS_PER_TASK // 2:
                    yield from buffer.pop().to_batches()
    if buffer:
        yield from merge_counts(buffer).to_batches()


def sum_over_items(
    docs: DataFrame,
    lookup_df: DataFrame,
    value_cols: Sequence[str],
    splitter: ItemSplitter,
    broadcast_limit: int,
    stage: Stage,
) -> DataFrame:
    """Return ``n_items`` and the sum of each of ``value_cols`` per ``corpus.DOC_KEY``.

    ``lookup_df`` must have a row, including ``uses``, for every ``item`` in the documents. At most
    ``broadcast_limit`` of its rows, with items of at most 64 bytes, are collected and broadcast.
    """
    top = (
        _select_most_frequent(lookup_df, broadcast_limit)
        .select("item", *value_cols)
        .toArrow()
    )
    # Items missing from the broadcast get index -1, which selects the appended 0.
    padded = {name: np.append(top[name].to_numpy(), 0.0) for name in value_cols}
    lookup_bc = corpus.broadcast(
        docs.sparkSession, (pd.Index(top["item"].to_numpy()), padded)
    )

    def sum_frequent_items(texts: pa.Array) -> dict:
        item_index, columns = lookup_bc.value
        items = splitter.cut(texts)
        encoded = items.values.dictionary_encode()
        row_ids = items.row_numbers()
        indices = item_index.get_indexer(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        indices = indices[encoded.indices.to_numpy()]
        rare = np.flatnonzero(indices < 0)
        return {
            "n_items": items.sizes,
            "rare": Ragged(
                items.values.take(rare), np.searchsorted(rare, items.bounds)
            ).to_lists(),
            **{
                name: np.bincount(row_ids, columns[name][indices], len(texts))
                for name in columns
            },
        }

    fields = ", ".join(["n_items long", *(f"{name} double" for name in value_cols)])
    sum_udf = corpus.chunked_arrow_udf(
        sum_frequent_items, f"{fields}, rare array<{splitter.kind}>"
    )
    row_id = F.monotonically_increasing_id().alias("row")
    partials = docs.select(
        *corpus.doc_key_columns(), row_id, sum_udf(corpus.text()).alias("sums")
    )
    partials = stage(
        partials.select(*corpus.DOC_KEY, "row", "sums.*"), "frequent-item-sums"
    )

    rare = partials.select("row", F.explode("rare").alias("item"))
    rare = rare.join(force_shuffle_join(lookup_df), "item").groupBy("row")
    rare_sums = rare.agg(
        F.struct(*(F.sum(name).alias(name) for name in value_cols)).alias("rest")
    )
    totals = [
        (F.col(name) + F.coalesce(f"rest.{name}", F.lit(0))) for name in value_cols
    ]
    by_doc = partials.join(force_shuffle_join(rare_sums), "row", "left").groupBy(
        *corpus.DOC_KEY
    )
    return by_doc.agg(
        F.max("n_items").alias("n_items"),
        *(F.max(total).alias(name) for name, total in zip(value_cols, totals)),
    )


def _select_most_frequent(df: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent short items, using a histogram to avoid a sort."""
    short_df = df.where(
        F.octet_length(F.col("item").cast("string")) <= _MAX_BROADCAST_ITEM_LENGTH
    )
    frequency_bin = F.floor(16 * F.log2("uses"))
    min_bin = None
    for bin_id, size in sorted(
        short_df.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        if (limit := limit - size) < 0:
            break
        min_bin = bin_id
    return short_df.where(frequency_bin >= F.lit(min_bin))
