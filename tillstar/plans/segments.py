"""Segment-level totals of booked amounts, which are rounded per sale and therefore sum exactly."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import from_cents, rounded_ratio
from tillstar.plans.enrichment import with_booked_amounts, amounts_to_cents
from tillstar.plans.metrics import promotion_group
from tillstar.sources.schemas import SALE_DATE
from tillstar.sources.star import Source, open_star


def booked_total(amount: str, name: str | None = None) -> Column:
    """Sum a booked amount exactly in cents and convert to currency units; null if all are null."""
    return from_cents(F.sum(amount)).alias(name or amount)


def revenue_between(
    enriched_sales: DataFrame,
    first: date,
    last: date,
    by: Sequence[str] = ("region", "category"),
) -> DataFrame:
    """Compute sale count, net revenue and margin per group from ``first`` to ``last`` inclusive.

    On a date-partitioned table, partition pruning skips files outside the range.
    """
    return (
        amounts_to_cents(enriched_sales.filter(F.col(SALE_DATE).between(first, last)))
        .groupBy(*by)
        .agg(_line_count(), booked_total("net_revenue"), booked_total("gross_margin"))
    )


def daily_segment_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute sale count and booked totals per day, region, category and loyalty tier.

    Null segment values form their own groups.
    """
    segment_columns = ("region", "category", "loyalty_tier")
    sales = open_star(spark, source).sales(
        *segment_columns, "unit_cost", "discount_pct"
    )
    return (
        with_booked_amounts(sales)
        .groupBy(SALE_DATE, *segment_columns)
        .agg(
            _line_count(),
            booked_total("gross_revenue"),
            booked_total("discount_amount", "total_discount"),
            booked_total("net_revenue"),
            booked_total("gross_margin"),
        )
    )


def promotion_margin_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Compute discount, margin and loss-making sale count per category and promotion type."""
    star = open_star(spark, source)
    sales = star.sales("category", "unit_cost", "promotion_type", "discount_pct")
    margin_rate = rounded_ratio(F.sum("gross_margin"), F.sum("net_revenue"), 4)
    return (
        with_booked_amounts(sales)
        .groupBy("category", promotion_group())
        .agg(
            _line_count(),
            F.count_if(F.col("gross_margin") < 0).alias("loss_lines"),
            booked_total("discount_amount", "total_discount"),
            booked_total("net_revenue"),
            booked_total("gross_margin"),
            margin_rate.alias("gross_margin_pct"),
        )
    )


def _line_count() -> Column:
    return F.count("*").alias("transaction_lines")
