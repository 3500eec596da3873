"""Data quality checks: referential integrity, positive amounts and revenue reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.amounts import booked_discount_cents
from tillstar.functions.money import from_cents, round_exact_amount, to_cents
from tillstar.operators.frames import union_with_label
from tillstar.operators.lookup import fits_broadcast, lookup
from tillstar.operators.skew import key_counts
from tillstar.plans.metrics import sales_with_measures, sum_measures
from tillstar.sources.schemas import DIMENSIONS, SALE_DATE
from tillstar.sources.scratch import materialize
from tillstar.sources.star import Source, Star, open_star

VALID = "valid"

# The smallest price that rounds to a positive number of cents.
_MIN_PRICE = 0.005


def audit_keys(star: Star, sales: DataFrame) -> DataFrame:
    """Count null, matched and orphaned rows, and orphaned and unused keys, per foreign key.

    Sales are aggregated to one count per key before joining each dimension to avoid join skew.
    """

    def audit_key(key: str) -> DataFrame:
        dimension_keys = star.table(DIMENSIONS[key]).select(
            key, F.lit(True).alias("listed")
        )
        is_null = F.col(key).isNull()
        in_dimension = F.col("listed").isNotNull()
        is_orphan = ~is_null & ~in_dimension
        conditions = {
            "null_rows": is_null,
            "matched_rows": in_dimension,
            "orphan_rows": is_orphan,
        }
        row_counts = [
            F.coalesce(F.sum(F.when(condition, F.col("row_count"))), F.lit(0)).alias(
                name
            )
            for name, condition in conditions.items()
        ]
        return (
            key_counts(sales, key)
            .join(dimension_keys, key, "full")
            .agg(
                *row_counts,
                F.count_if(is_orphan).alias("orphan_keys"),
                F.count_if(F.col("row_count").isNull()).alias("unused_keys"),
            )
        )

    return union_with_label("key_column", {key: audit_key(key) for key in DIMENSIONS})


def with_unknown_key(star: Star, sales: DataFrame) -> DataFrame:
    """Add ``unknown_key``, identifying each sale's first non-null key missing from its dimension.

    If a dimension is too large to broadcast, an anti join finds the orphaned keys first. There are
    usually few enough to broadcast, so sales can still be flagged without shuffling them.
    """
    flagged_sales, violations = sales, []
    for key, dimension in DIMENSIONS.items():
        lookup_keys = star.table(dimension).select(key)
        is_matched = F.col(f"found_{key}").isNotNull()
        if fits_broadcast(lookup_keys):
            is_orphan = F.col(key).isNotNull() & ~is_matched
        else:
            sales_keys = sales.select(key).dropna().distinct()
            lookup_keys = materialize(
                sales_keys.join(lookup_keys, key, "left_anti"), "orphans"
            )
            is_orphan = is_matched
        flags = lookup_keys.withColumn(f"found_{key}", F.lit(True))
        flagged_sales = lookup(
            flagged_sales, flags, key, "transaction_id", profile=sales
        )
        violations.append(F.when(is_orphan, f"unknown_{key.removesuffix('_id')}"))
    return flagged_sales.select(
        *sales.columns, F.coalesce(*violations).alias("unknown_key")
    )


def with_status(star: Star) -> DataFrame:
    """Return all sales with a ``status`` column holding the first failed check, or ``valid``.

    The checks are, in order: ``missing_value`` (only the promotion is optional; NaN and infinite
    prices count as missing), ``unknown_store``, ``unknown_product``, ``unknown_customer``,
    ``unknown_promotion`` and ``bad_amount`` (non-positive quantity or price).
    """
    price = F.col("unit_price")
    is_missing = price.isNull() | price.isNaN() | (F.abs(price) == float("inf"))
    for name in ("store_id", "product_id", "customer_id", "quantity"):
        is_missing |= F.col(name).isNull()
    has_invalid_amount = (F.col("quantity") <= 0) | (price < _MIN_PRICE)
    status = F.coalesce(
        F.when(is_missing, "missing_value"),
        F.col("unknown_key"),
        F.when(has_invalid_amount, "bad_amount").otherwise(VALID),
    )
    return (
        with_unknown_key(star, star.sales())
        .withColumn("status", status)
        .drop("unknown_key")
    )


def foreign_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit the four foreign keys in sales and report what an inner join would drop."""
    star = open_star(spark, source)
    return audit_keys(star, star.sales())


def revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile daily net revenue from unrounded amounts with booked revenue, rounded per sale.

    This explains why reports on the raw star schema and the enriched table differ by a few cents.
    """
    gross = F.col("gross")
    daily_totals = (
        sales_with_measures(open_star(spark, source))
        .groupBy(SALE_DATE)
        .agg(
            *sum_measures("net"),
            F.sum(gross - booked_discount_cents(gross)).alias("booked"),
            F.count_if(F.col("net.rest") != 0).alias("differing_sales"),
        )
        .withColumn("metric_net_revenue", round_exact_amount("net"))
    )
    return daily_totals.select(
        SALE_DATE,
        "metric_net_revenue",
        from_cents(F.col("booked")).alias("booked_net_revenue"),
        from_cents(F.col("booked") - to_cents("metric_net_revenue")).alias(
            "difference"
        ),
        "differing_sales",
    )
