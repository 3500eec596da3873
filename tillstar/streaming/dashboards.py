"""Streaming jobs that maintain small summary tables. State grows only with days and stores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.money import round_exact_amount
from tillstar.operators.skew import key_counts, skew_summary, mitigation_tier
from tillstar.plans.metrics import (
    DEFAULT_TOP_K,
    top_stores_by_revenue,
    descending_order,
    sum_measures,
    with_measures,
)
from tillstar.sources.schemas import SALE_DATE
from tillstar.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

LIVE_DAILY_REVENUE = "live_daily_revenue"
LIVE_TOP_STORES = "live_top_stores"
LIVE_DAILY_SKEW = "live_daily_skew"


def stream_daily_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily sales counts and net revenue; late-arriving sales update their sale date.

    The state holds unrounded totals, so results do not depend on batch boundaries.
    """
    job = StreamJob(spark, source, target, LIVE_DAILY_REVENUE, pace)
    daily_totals = (
        with_measures(job.sales("discount_pct"))
        .groupBy(SALE_DATE)
        .agg(*sum_measures("lines", "net"))
    )

    def round_totals(totals: DataFrame) -> DataFrame:
        line_count = F.col("lines").alias("transaction_lines")
        return totals.select(
            SALE_DATE, line_count, round_exact_amount("net").alias("daily_net_revenue")
        )

    return job.keep_current(daily_totals, round_totals)


def stream_top_stores(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Maintain a ranking of the top ``k`` stores by net revenue.

    The state holds every store's total, since any store can still enter the top ``k``.
    """
    job = StreamJob(spark, source, target, LIVE_TOP_STORES, pace)
    store_totals = (
        with_measures(job.sales("discount_pct"))
        .groupBy("store_id")
        .agg(*sum_measures("net"))
    )

    def rank_stores(subtotals: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.orderBy(*descending_order("store_id")))
        return top_stores_by_revenue(job.star, subtotals, k).select(
            rank.alias("store_rank"), "*"
        )

    return job.keep_current(store_totals, rank_stores)


def stream_daily_skew(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each day's store skew metrics, busiest store and recommended mitigation tier."""
    job = StreamJob(spark, source, target, LIVE_DAILY_SKEW, pace)
    daily_counts = key_counts(job.sales(), SALE_DATE, "store_id")

    def summarize_skew(counts: DataFrame) -> DataFrame:
        store_id = F.col("store_id")
        hot_store_id = F.min_by(
            store_id, F.struct(-F.col("row_count"), store_id.isNull(), store_id)
        )
        return skew_summary(
            counts, [SALE_DATE], hot_store_id.alias("hot_store_id")
        ).select(
            SALE_DATE,
            F.col("total_rows").alias("row_count"),
            "hot_store_id",
            "max_rows",
            "median_rows",
            "hot_key_share_pct",
            "max_to_median_ratio",
            mitigation_tier().alias("tier"),
        )

    return job.keep_current(daily_counts, summarize_skew)
