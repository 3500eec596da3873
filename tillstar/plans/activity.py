"""Customer activity periods, purchase gaps and retention under the inactivity-based churn rule."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.money import round_exact_amount, rounded_ratio
from tillstar.plans.features import CHURN_DAYS, date_aggregates, snapshot_date
from tillstar.plans.metrics import sales_with_measures, sum_measures
from tillstar.sources.schemas import SALE_DATE
from tillstar.sources.star import Source, open_star


def active_customers_approx(
    spark: SparkSession, source: Source, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Estimate distinct buyers and active (not yet churned) customers for each day with sales.

    Sales are scanned once and aggregated into daily HyperLogLog sketches. Each sketch is merged
    into the days on which its buyers are still active, so the sliding window never rescans sales.
    """
    daily_sketches = (
        open_star(spark, source)
        .sales()
        .groupBy(SALE_DATE)
        .agg(
            F.count("*").alias("sales"), F.hll_sketch_agg("customer_id").alias("buyers")
        )
    )
    is_sale_date = F.col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(churn_days)))
        )
        .groupBy(F.date_add(SALE_DATE, "age").alias(SALE_DATE))
        .agg(
            F.max(F.when(is_sale_date, F.col("sales"))).alias("row_count"),
            F.max(F.when(is_sale_date, F.hll_sketch_estimate("buyers"))).alias(
                "approx_buyers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias(
                "approx_active_customers"
            ),
        )
        .dropna(subset="row_count")
    )


def purchase_spans(sales: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Return each customer's first and last purchase dates per period of ``churn_days + 1`` days.

    A gap longer than ``churn_days`` cannot fit within one period, so ``purchase_gaps`` needs only
    these two dates. This leaves a few rows per customer per year, regardless of purchase volume.
    Guest rows are retained because they count towards the snapshot date.
    """
    period = F.floor(F.unix_date(SALE_DATE) / (churn_days + 1)).alias("period")
    return sales.groupBy("customer_id", period).agg(*date_aggregates())


def purchase_gaps(spans: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Return each customer's gaps longer than ``churn_days`` between purchase spans.

    Spans may overlap. A gap runs from ``last_purchase_date`` to ``comeback_date``. Every customer
    also has two open-ended gaps: one before their first purchase (null start) and one after their
    last (null end).
    """
    customer_window = Window.partitionBy("customer_id").orderBy("first_purchase_date")
    preceding_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    max_prior_end = F.col("reached")
    span_start = F.col("first_purchase_date")
    spans = spans.withColumns(
        {
            "reached": F.max("last_purchase_date").over(preceding_window),
            "next": F.lead(span_start).over(customer_window),
        }
    )

    def build_gap(start: Column, end: Column) -> Column:
        return F.struct(start.alias("last_purchase_date"), end.alias("comeback_date"))

    has_gap_before = max_prior_end.isNull() | (
        F.datediff(span_start, max_prior_end) > churn_days
    )
    gap_before = F.when(has_gap_before, build_gap(max_prior_end, span_start))
    last_purchase = F.greatest(max_prior_end, "last_purchase_date")
    final_gap = F.when(F.col("next").isNull(), build_gap(last_purchase, F.col("next")))
    return spans.select(
        "customer_id", F.inline(F.array_compact(F.array(gap_before, final_gap)))
    )


def active_periods(gaps: DataFrame) -> DataFrame:
    """Return the active spans between gaps, given each customer's complete ``purchase_gaps``."""
    customer_window = Window.partitionBy("customer_id").orderBy("last_purchase_date")
    end = F.lead("last_purchase_date").over(customer_window).alias("last_purchase_date")
    start = F.col("comeback_date").alias("first_purchase_date")
    return gaps.select("customer_id", start, end).dropna()


def with_gap_days(gaps: DataFrame, as_of_date: date | None) -> DataFrame:
    """Add each gap's length in days, up to ``comeback_date`` or, if null, ``as_of_date``."""
    end = F.coalesce("comeback_date", F.lit(as_of_date))
    return gaps.withColumn("gap_days", F.datediff(end, "last_purchase_date"))


def reactivation_rate_by_month(
    spark: SparkSession, source: Source, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Compute the share of churn events followed by another purchase, by churn month.

    A customer who buys on the first day beyond ``churn_days`` is not labelled as churned, so that
    gap is excluded. A high reactivation rate means that ``churn_days`` is too short. Recent months
    have had less time for reactivations.
    """
    sales = open_star(spark, source).sales()
    gaps = purchase_gaps(
        purchase_spans(sales.dropna(subset="customer_id"), churn_days), churn_days
    )
    churn_date = F.date_add("last_purchase_date", churn_days + 1)
    last_inactive_date = F.coalesce(
        F.date_sub("comeback_date", 1), F.lit(snapshot_date(sales))
    )
    churn_events = gaps.filter(churn_date <= last_inactive_date)
    return churn_events.groupBy(F.trunc(churn_date, "month").alias("churn_month")).agg(
        F.count("*").alias("churns"),
        F.count("comeback_date").alias("comebacks"),
        rounded_ratio(F.count("comeback_date"), F.count("*"), 4).alias("comeback_rate"),
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly buyers, retention and net revenue for each first-purchase-month cohort.

    This shows churn without an inactivity threshold. Sales are pre-aggregated to one row per
    customer and month, so each window partition holds at most one row per month.
    """
    month = F.trunc(SALE_DATE, "month").alias("month")
    cohort_age = (
        F.months_between("month", "cohort_month")
        .cast("int")
        .alias("months_since_first")
    )
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort_month"))
    return (
        sales_with_measures(open_star(spark, source))
        .dropna(subset="customer_id")
        .groupBy("customer_id", month)
        .agg(*sum_measures("net"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", cohort_age)
        .agg(F.count("*").alias("buyers"), *sum_measures("net"))
        .withColumn("retention_rate", rounded_ratio(F.col("buyers"), cohort_size, 4))
        .withColumn("total_net_revenue", round_exact_amount("net"))
        .drop("net")
    )
