"""Hot key and heavy hitter detection without counting every distinct value."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.frames import coalesce_for_sketches

# Expected number of sampled rows for a key whose share is exactly ``min_share``.
_SAMPLES_PER_HOT_KEY = 200


def null_safe_isin(column: str, values: Sequence[Any]) -> Column:
    """Like ``isin``, but null matches ``None`` and the result is never null."""
    is_listed = F.col(column).isin([value for value in values if value is not None])
    if None in values:
        return F.col(column).isNull() | is_listed
    return F.col(column).isNotNull() & is_listed


def sample_hot_keys(df: DataFrame, key: str, min_share: float) -> dict[Any, float]:
    """Estimate the row shares of non-null keys at or above ``min_share``, in descending order.

    There are at most ``1 / min_share`` such keys. They come from a sample, so use them only to
    mitigate skew, never to determine results.
    """
    total = df.count()
    if total == 0:
        return {}
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_share / total)
    sample_size = total * fraction
    counts = df.select(key).sample(fraction, seed=0).dropna().groupBy(key).count()
    hot_keys = counts.filter(F.col("count") >= min_share * sample_size).collect()
    return {
        value: count / sample_size
        for value, count in sorted(hot_keys, key=lambda r: -r[1])
    }


def hot_keys_from_counts(
    df: DataFrame, key: str, count_col: str, min_share: float
) -> dict[Any, float]:
    """Like ``sample_hot_keys``, but use precomputed per-key row counts from ``count_col``."""
    share = F.col(count_col) / F.lit(df.agg(F.sum(count_col)).first()[0])
    return dict(df.filter(share >= min_share).select(key, share).collect())


def heavy_hitters(df: DataFrame, columns: Sequence[str], min_share: float) -> DataFrame:
    """Return ``key_column, key_value, row_count`` for values in at least ``min_share`` of rows.

    The first pass keeps ``1 / min_share`` counters per column and has no false negatives in any
    row order. The second pass counts only those candidates, which removes false positives and gives
    exact counts. Memory use and shuffle size are independent of cardinality in both passes.
    """
    freq_items = coalesce_for_sketches(df.select(*columns)).freqItems(
        list(columns), min_share
    )

    def tag_candidate(name: str, candidates: list) -> Column:
        value = F.when(
            null_safe_isin(name, candidates), F.struct(F.col(name).alias("key_value"))
        )
        return F.struct(F.lit(name).alias("key_column"), value.alias("candidate"))

    # Non-candidates share one group per column, so each column's counts sum to the total row count.
    tagged_df = df.select(
        F.inline(F.array(*map(tag_candidate, columns, freq_items.first())))
    )
    counts = tagged_df.groupBy("key_column", "candidate").agg(
        F.count("*").alias("row_count")
    )
    share = F.col("row_count") / F.sum("row_count").over(
        Window.partitionBy("key_column")
    )
    heavy = counts.withColumn("share", share).filter(F.col("share") >= min_share)
    return heavy.dropna(subset="candidate").select(
        "key_column", "candidate.key_value", "row_count"
    )
