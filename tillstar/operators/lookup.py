"""Skew-resistant many-to-one joins against lookup tables of any size."""

import math
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.frequent import null_safe_isin, sample_hot_keys
from tillstar.session import get_shuffle_partitions, get_target_partition_bytes
from tillstar.sources.scratch import materialize

# Rarer keys are left to Spark's adaptive skew handling; this caps the number of hot keys at 1,000.
MIN_HOT_SHARE = 0.001
_SALTS_PER_TASK = 4
# The Bloom filter uses 16 bits per key up to 32 MB; beyond that its false positive rate rises.
_KEYS_PER_WORD = 4
_USELESS_KEYS_PER_WORD = 48
_MAX_WORDS = 1 << 22
_KEY_RANGES = 32


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether Spark's size estimate for ``df`` is within ``max_bytes``.

    The limit defaults to the session's broadcast threshold. Always false if that is disabled.
    """
    return _fits_memory(df, 1, max_bytes)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``lookup_df`` on its unique ``key``, keeping rows with null or unmatched keys.

    Uses a broadcast join if ``lookup_df`` is small enough, and otherwise a shuffle join with hot
    and null keys salted by ``spread_by``, a column that varies within a key. Hot keys are sampled
    from ``profile`` if given: pass one when ``df`` is streaming or expensive to compute.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, "left")
    min_share = max(
        MIN_HOT_SHARE, 1 / _SALTS_PER_TASK / get_shuffle_partitions(df.sparkSession)
    )
    shares = sample_hot_keys(df if profile is None else profile, key, min_share)
    return salted_join(df, lookup_df, key, spread_by, shares)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    shares: Mapping[Any, float],
) -> DataFrame:
    """Run the salted shuffle join of ``lookup``, given each hot key's share of the rows."""
    n_tasks = get_shuffle_partitions(df.sparkSession)
    salts_by_key = {
        k: math.ceil(share * _SALTS_PER_TASK * n_tasks) for k, share in shares.items()
    }
    salts = _salt_count(
        key, {k: count for k, count in salts_by_key.items() if count > 1}
    )

    # Null keys never match, so their rows can go to any partition without replicating lookup rows.
    row_hash = F.xxhash64(spread_by)
    salt = F.when(F.col(key).isNull(), row_hash).otherwise(F.pmod(row_hash, salts))
    replicas = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), salts - 1))
    )
    if _fits_memory(lookup_df, n_tasks):
        # Unique keys partition evenly, so a shuffle hash join is safe and avoids a sort.
        replicas = replicas.hint("shuffle_hash")
    return (
        df.withColumn("_salt", salt)
        .join(replicas, [key, "_salt"], "left")
        .drop("_salt")
    )


def grouped_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    group_id: Column,
    n_groups: int,
    buckets: int,
) -> DataFrame:
    """Like ``lookup``, but also partition by integer ``group_id % n_groups`` in the same shuffle.

    Each group gets ``buckets`` partitions, with one copy of ``lookup_df`` hash-partitioned across
    them by key. Lookup rows for hot keys are replicated to every partition, so that hot keys can
    be salted like null keys.
    """
    min_share = max(MIN_HOT_SHARE, 1 / _SALTS_PER_TASK / buckets)
    hot_keys = list(sample_hot_keys(df, key, min_share)) if buckets > 1 else []
    is_salted = null_safe_isin(key, [None, *hot_keys])
    bucket, salt = (
        F.pmod(F.xxhash64(name), F.lit(buckets)) for name in (key, spread_by)
    )

    offset = F.pmod(F.coalesce(group_id, F.lit(0)), F.lit(n_groups)) * buckets
    df = df.withColumn(
        "_task", (offset + F.when(is_salted, salt).otherwise(bucket)).cast("int")
    )
    n_tasks = n_groups * buckets
    all_task_ids = F.sequence(F.lit(0), F.lit(n_tasks - 1))
    bucket_task_ids = F.sequence(bucket.cast("int"), F.lit(n_tasks - 1), F.lit(buckets))
    task_ids = F.when(is_salted, all_task_ids).otherwise(bucket_task_ids)
    replicas = lookup_df.withColumn("_task", F.explode(task_ids)).repartitionById(
        n_tasks, "_task"
    )
    if _fits_memory(lookup_df, buckets, get_target_partition_bytes(df.sparkSession)):
        replicas = replicas.hint("shuffle_hash")
    return (
        df.repartitionById(n_tasks, "_task")
        .join(replicas, [key, "_task"], "left")
        .drop("_task")
    )


def semi_join(df: DataFrame, keys_df: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys_df``, which must have unique keys.

    ``df`` is filtered in a single scan and materialised, so the result is cheap to reread. The
    filter is exact if the keys can be broadcast. Otherwise it uses ``bloom_filter_predicate``,
    followed by a join with the skew handling of ``lookup``.
    """
    keys_df = keys_df.select(key)
    if fits_broadcast(keys_df):
        return materialize(df.join(F.broadcast(keys_df), key, "left_semi"), "matching")
    candidates_df = materialize(
        df.filter(bloom_filter_predicate(keys_df, key)), "matching"
    )
    flagged_df = lookup(
        candidates_df, keys_df.withColumn("_matches", F.lit(True)), key, spread_by
    )
    return flagged_df.filter("_matches").drop("_matches")


def anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` is not in ``keys_df``, scanning twice so most skip the shuffle."""
    candidates_df, unmatched_df = split_for_join(df, keys_df, key)
    return unmatched_df.unionByName(candidates_df.join(keys_df, key, "left_anti"))


def split_for_join(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``lookup_df`` and rows that definitely do not.

    Each result is a separate scan, so only the first needs to be shuffled for a join.
    """
    might_match = bloom_filter_predicate(lookup_df, key)
    return df.filter(might_match), df.filter(~might_match)


def bloom_filter_predicate(df: DataFrame, key: str) -> Column:
    """Build a Bloom filter matching every non-null ``key`` in ``df``, with few false positives.

    The filter size is capped. If there are enough keys to saturate it, no filter is built and
    every non-null key passes.
    """
    n_keys = df.count()
    if n_keys > _USELESS_KEYS_PER_WORD * _MAX_WORDS:
        return F.col(key).isNotNull()
    n_words = min(_MAX_WORDS, n_keys // _KEYS_PER_WORD + 1)
    key_hash = f"xxhash64(`{key}`)"
    word = F.expr(f"int(shiftrightunsigned({key_hash}, 24) % {n_words})")
    bits = (
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    mask = F.expr(" | ".join(bits))

    zeros = df.sparkSession.range(n_words).select(
        F.col("id").alias("word"), F.lit(0).alias("bits")
    )
    words = (
        zeros.union(df.select(word, mask))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    bitmap = words.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"])
    return F.col(key).isNotNull() & (
        F.get(bitmap.scalar(), word).bitwiseAND(mask) == mask
    )


def key_range_predicate(df: DataFrame, key: str) -> Column:
    """Build a filter of a few ranges covering all integer keys in ``df``, for row group pruning."""
    min_max = F.min(key), F.max(key)
    min_key, max_key = df.agg(*min_max).first()
    in_range = F.lit(False)
    if min_key is not None:
        bin_id = F.floor(F.col(key) / ((max_key - min_key) / _KEY_RANGES + 1))
        for _, low, high in (
            df.dropna(subset=key).groupBy(bin_id).agg(*min_max).collect()
        ):
            in_range |= F.col(key).between(low, high)
    return in_range


def bucketed_join(
    df: DataFrame, lookup_df: DataFrame, key: str, buckets: int
) -> DataFrame:
    """Inner-join two tables bucketed identically by ``key``, without shuffling either.

    ``key`` must be unique in ``lookup_df``. One task joins a whole bucket, so a key that would grow
    its bucket by 25% or more is handled separately: its rows are scanned in parallel and
    broadcast-joined to their lookup row. There are at most 1,000 such keys.
    """
    hot_keys = list(
        sample_hot_keys(df, key, max(MIN_HOT_SHARE, 1 / buckets / _SALTS_PER_TASK))
    )
    if not hot_keys:
        return df.join(lookup_df.hint("merge"), key)
    is_hot = null_safe_isin(key, hot_keys)
    non_hot_df = df.filter(~is_hot).join(lookup_df.hint("merge"), key)
    return non_hot_df.unionByName(
        df.filter(is_hot).join(F.broadcast(lookup_df.filter(is_hot)), key)
    )


def _fits_memory(
    df: DataFrame, n_partitions: int, max_bytes: int | None = None
) -> bool:
    """Return whether each of ``n_partitions`` equal partitions fits the broadcast size limit."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return threshold > 0 and size_bytes <= (max_bytes or threshold) * n_partitions


def _salt_count(key: str, salts_by_key: dict) -> Column:
    """Return the number of salts for each row's key, defaulting to 1."""
    if not salts_by_key:
        return F.lit(1)
    hot_keys = list(salts_by_key)
    salt_counts = list(salts_by_key.values())
    n_salts = F.element_at(
        F.map_from_arrays(F.lit(hot_keys), F.lit(salt_counts)), F.col(key)
    )
    # Map lookups are linear scans, so the hash-based ``isin`` check lets non-hot keys skip them.
    return F.when(F.col(key).isin(hot_keys), n_salts).otherwise(1)
