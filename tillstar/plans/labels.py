"""Diagnostics for the inactivity-based churn label, and a percentile-based alternative."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.money import CENTS_PER_UNIT, rounded_ratio, to_cents
from tillstar.plans.features import (
    CHURN_DAYS,
    RECENCY,
    recency_features,
    revenue_and_recency,
)
from tillstar.sources.scratch import materialize
from tillstar.sources.star import Source, open_star

# Both percentile-based labels mark customers above this recency quantile as churned.
CHURN_QUANTILE = 0.75


def count_customers_by_label(customers: DataFrame) -> DataFrame:
    """Count customers per ``churn_label``."""
    counts = customers.groupBy("churn_label").agg(F.count("*").alias("customers"))
    return counts.orderBy("churn_label")


def churn_per_tier(customers: DataFrame) -> DataFrame:
    """Compute customer count, churn rate and average non-null total revenue per loyalty tier."""
    revenue = to_cents("total_revenue")
    return (
        customers.groupBy("loyalty_tier")
        .agg(
            F.count("*").alias("customers"),
            rounded_ratio(F.sum("churn_label"), F.count("*"), 4).alias("churn_rate"),
            rounded_ratio(F.sum(revenue), F.count(revenue) * CENTS_PER_UNIT, 2).alias(
                "avg_total_revenue"
            ),
        )
        .orderBy("loyalty_tier")
    )


def label_distribution(
    spark: SparkSession, source: Source, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Count churned and retained customers. If only one label appears, the rule needs tuning."""
    return count_customers_by_label(recency_features(spark, source, churn_days))


def churn_by_tier(spark: SparkSession, source: Source) -> DataFrame:
    """Compute churn rate and average revenue per loyalty tier (null for unmatched customers)."""
    star = open_star(spark, source)
    return churn_per_tier(
        star.describe_totals(revenue_and_recency(star), "customer_id", "loyalty_tier")
    )


def churn_rate_by_cutoff(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the churn rate using each observed recency value as the inactivity cutoff."""
    histogram = (
        recency_features(spark, source)
        .groupBy(F.col(RECENCY).alias("cutoff_days"))
        .agg(F.count("*").alias("customers_at_cutoff"))
    )
    # Unpartitioned windows are safe: there is at most one row per day, regardless of customer count.
    cutoff_window = Window.orderBy("cutoff_days")
    customer_count = F.sum("customers_at_cutoff")
    total_count = customer_count.over(
        cutoff_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    churned_count = total_count - customer_count.over(cutoff_window)
    return histogram.withColumns(
        {
            "churned_customers": churned_count,
            "churn_rate": rounded_ratio(churned_count, total_count, 4),
        }
    )


def churn_label_percentile(
    spark: SparkSession, source: Source, quantile: float = CHURN_QUANTILE
) -> DataFrame:
    """Label customers as churned when their recency exceeds the discrete ``quantile``.

    Customers with equal recency get the same label, so many ties can result in no churned customers.
    Recency has one value per calendar day, so the exact percentile is as cheap as a sketch.
    """
    customers = recency_features(spark, source).select("customer_id", RECENCY)
    customers = materialize(customers, "recency")
    percentile_expr = (
        f"percentile_disc({float(quantile)}) WITHIN GROUP (ORDER BY {RECENCY})"
    )
    cutoff = F.lit(customers.selectExpr(percentile_expr).first()[0]).cast("int")
    return customers.withColumns(
        {"cutoff_days": cutoff, "churn_label": (F.col(RECENCY) > cutoff).cast("int")}
    )
