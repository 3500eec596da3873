"""Key skew detection and mitigation.

The mitigation tiers, cheapest first:

``NONE``
    Partial aggregation absorbs the skew.
``AQE``
    Adaptive query execution splits the oversized partitions of a join.
``SALT``
    Salting spreads every key over several tasks.
``SPLIT``
    One hot key accounts for most of the table and is processed separately.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import divide_truncated, rounded_ratio
from tillstar.operators.frequent import null_safe_isin
from tillstar.session import scoped_settings
from tillstar.sources.scratch import checkpoint_rows

NONE = "NONE"
AQE = "AQE"
SALT = "SALT"
SPLIT = "SPLIT"

# Tier thresholds: max-to-median ratios of rows per key, and the hottest key's percentage of rows.
SKEWED_RATIO = 5
SALT_RATIO = 50
SPLIT_SHARE_PCT = 80

# Default settings for each mitigation.
SKEWED_PARTITION_SIZE = "64m"
SALTS = 16
HOT_PARALLELISM = 100

# Maps a column name to an aggregate that can be reapplied to partial results, e.g. sum, min or max.
Combiner = Callable[[str], Column]


def key_counts(rows: DataFrame, *keys: str) -> DataFrame:
    """Return ``row_count`` per key, treating null as a single key."""
    return rows.groupBy(*keys).agg(F.count("*").alias("row_count"))


def key_count_order(key: str) -> list[Column]:
    """Return sort expressions for ``row_count`` descending, then key ascending with nulls last."""
    return [F.desc("row_count"), F.asc_nulls_last(key)]


def top_keys(counts_df: DataFrame, key: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent keys from the output of ``key_counts``."""
    return counts_df.orderBy(*key_count_order(key)).limit(k)


def skew_summary(
    counts_df: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Summarise ``key_counts`` in one row, or one per group, including any ``extra_aggs``.

    The median is exact and takes the lower of two middle counts. Its state is one entry per distinct
    count, which is at most ``sqrt(2 n)`` entries for ``n`` rows, regardless of key cardinality.
    """
    summary_df = counts_df.groupBy(*by).agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("total_rows"),
        F.count("*").alias("num_distinct_keys"),
        F.max("row_count").alias("max_rows"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY row_count)")
        .cast("long")
        .alias("median_rows"),
        F.min("row_count").alias("min_rows"),
        *extra_aggs,
    )
    max_rows = F.col("max_rows")
    return summary_df.withColumns(
        {
            "hot_key_share_pct": rounded_ratio(max_rows * 100, F.col("total_rows"), 2),
            "max_to_median_ratio": rounded_ratio(max_rows, F.col("median_rows"), 1),
        }
    )


def mitigation_tier(wide_state: bool = False) -> Column:
    """Return the mitigation tier for a row of ``skew_summary``.

    AQE splits skewed partitions only for joins. With ``wide_state`` (windows or aggregates with
    large state per key), moderate skew therefore also requires salting.
    """
    ratio = F.col("max_to_median_ratio")
    return (
        F.when(ratio.isNull() | (ratio < SKEWED_RATIO), NONE)
        .when(F.col("hot_key_share_pct") > SPLIT_SHARE_PCT, SPLIT)
        .when(ratio > SALT_RATIO, SALT)
        .otherwise(SALT if wide_state else AQE)
    )


def required_salt_count(partitions: int, target_pct: float) -> Column:
    """Return the salt count for a ``skew_summary`` row: ceil(hot key share * partitions / target)."""
    if partitions < 1 or target_pct <= 0:
        raise ValueError("partitions and the target percentage must be positive")
    factor = partitions / Fraction(str(target_pct))
    divisor = F.nullif(F.col("total_rows"), F.lit(0)) * factor.denominator
    num_salts = divide_truncated(
        F.col("max_rows") * factor.numerator + divisor - 1, divisor
    )
    return F.coalesce(num_salts, F.lit(1)).cast("int")


def self_join_sizes(rows: DataFrame, key: str) -> DataFrame:
    """Compute a self-join's output size per non-null key (``pair_count``) without running it."""
    counts_df = key_counts(rows.filter(F.col(key).isNotNull()), key)
    row_count = F.col("row_count").cast("decimal(18,0)")
    return counts_df.withColumn("pair_count", row_count * row_count)


def adaptive_skew_joins(
    spark: SparkSession, partition_size: str | None = None
) -> AbstractContextManager:
    """Return a context manager that enables AQE skew join handling for actions run inside it.

    The skewed partition threshold is ``partition_size`` if given, otherwise the value explicitly
    set on the session, otherwise 64 MiB.
    """
    threshold_key = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    return scoped_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            threshold_key: partition_size
            or spark.conf.get(threshold_key, SKEWED_PARTITION_SIZE),
            # Otherwise Spark skips the split when an aggregation on the join key follows.
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        },
    )


def split_skewed_joins(
    joined_df: DataFrame, partition_size: str | None = None
) -> tuple[DataFrame, bool]:
    """Checkpoint under ``adaptive_skew_joins``; return the result and whether a partition was split."""
    with adaptive_skew_joins(joined_df.sparkSession, partition_size):
        result_df = checkpoint_rows(joined_df)
    return (
        result_df,
        "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString(),
    )


def plain_aggregate(
    rows: DataFrame, keys: Sequence[str | Column], measures: Mapping[str, Combiner]
) -> DataFrame:
    """Aggregate each measure column by key."""
    return rows.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in measures.items())
    )


def salted_aggregate(
    rows: DataFrame,
    key: str,
    measures: Mapping[str, Combiner],
    spread_by: str,
    num_salts: int = SALTS,
) -> DataFrame:
    """Aggregate by key and salt, then by key (the SALT tier). Hot keys need not be known."""
    if num_salts < 1:
        raise ValueError("at least one salt is needed")
    salt = F.pmod(F.xxhash64(spread_by), F.lit(num_salts)).alias("_salt")
    return plain_aggregate(
        plain_aggregate(rows, [key, salt], measures), [key], measures
    )


def split_aggregate(
    rows: DataFrame,
    key: str,
    measures: Mapping[str, Combiner],
    spread_by: str,
    hot_keys: Sequence[Any],
    parallelism: int = HOT_PARALLELISM,
) -> DataFrame:
    """Aggregate by key, processing ``hot_keys`` in ``parallelism`` separate tasks (the SPLIT tier).

    Every row goes through exactly one of the two branches, including rows with a null key.
    """
    is_hot = null_safe_isin(key, hot_keys)
    projected_df = rows.select(key, spread_by, *measures)
    hot_df = plain_aggregate(
        projected_df.filter(is_hot).repartition(parallelism, spread_by), [key], measures
    )
    return hot_df.unionByName(
        plain_aggregate(projected_df.filter(~is_hot), [key], measures)
    )
