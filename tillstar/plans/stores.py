"""Per-store reports that handle data skew when one store accounts for much of the sales table.

Simple sums are partially aggregated before the shuffle and need no skew handling. Joins, windows,
distinct counts, collected lists and percentiles do, and each report documents how it avoids sending
an entire store to one task. Unknown store ids are included, and null ids form a single group.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.amounts import net_millicents
from tillstar.functions.money import (
    CENTS_PER_UNIT,
    MILLS_PER_UNIT,
    exact_to_millicents,
    from_cents,
    round_exact_amount,
    round_amount_parts,
    rounded_ratio,
    to_cents,
)
from tillstar.operators.frames import coalesce_for_sketches
from tillstar.operators.frequent import hot_keys_from_counts
from tillstar.operators.lookup import MIN_HOT_SHARE, fits_broadcast, salted_join
from tillstar.operators.ordering import running_totals, top_per_group
from tillstar.plans.metrics import (
    DEFAULT_TOP_K,
    descending_order,
    sales_with_measures,
    net_revenue_by,
    sum_measures,
)
from tillstar.session import unset_defaults, run_concurrently, scoped_settings
from tillstar.sources.schemas import RETURNS
from tillstar.sources.scratch import materialize
from tillstar.sources.star import Source, open_star

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# By default, Spark falls back to sort-based aggregation once a task holds sketches for 128 groups.
_SKETCH_AGGREGATION_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "512"
}


def sale_shares_skew_join(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sale with its store and customer net revenue totals and its share of each.

    The totals are materialized first so their actual size determines whether to use a broadcast or
    a salted join. Their row counts also identify the hot keys to salt. A sale with a null store or
    customer id gets a null for that total.
    """
    star = open_star(spark, source)
    measures_df = sales_with_measures(star)

    def materialize_totals(entity: str) -> DataFrame:
        key = f"{entity}_id"
        totals = (
            measures_df.dropna(subset=key)
            .groupBy(key)
            .agg(*sum_measures("net", "lines"))
        )
        rounded = round_exact_amount("net").alias(f"{entity}_net_revenue")
        unrounded = exact_to_millicents("net", "double").alias(f"{entity}_net")
        return materialize(
            totals.select(key, "lines", rounded, unrounded), f"{entity}-totals"
        )

    entities = ("store", "customer")
    stores, customers = run_concurrently(
        spark, [partial(materialize_totals, entity) for entity in entities]
    )
    sales = star.sales("discount_pct").withColumn("net", net_millicents())
    for join_key, totals in {"customer_id": customers, "store_id": stores}.items():
        if fits_broadcast(totals):
            sales = sales.join(F.broadcast(totals.drop("lines")), join_key, "left")
        else:
            hot_keys = hot_keys_from_counts(totals, join_key, "lines", MIN_HOT_SHARE)
            sales = salted_join(
                sales, totals.drop("lines"), join_key, "transaction_id", hot_keys
            )
    return sales.select(
        "transaction_id",
        "store_id",
        "customer_id",
        "store_net_revenue",
        "customer_net_revenue",
        *(
            F.try_divide("net", f"{entity}_net").alias(f"{entity}_share")
            for entity in entities
        ),
    )


def returns_vs_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Compute refunds and return rates per selling store, regardless of where goods were returned.

    Returns are deduplicated, and those without a matching sale are excluded. They are aggregated
    to one row per sale first, so the two large fact tables join one-to-one without fan-out.
    """
    star = open_star(spark, source)
    returns = (
        star.table(RETURNS)
        .dropna(subset="transaction_id")
        .select(
            "return_id", "transaction_id", to_cents("refund_amount").alias("refund")
        )
        .distinct()
        .groupBy("transaction_id")
        .agg(F.count("*").alias("returns"), F.sum("refund").alias("refund"))
    )
    store_totals = (
        sales_with_measures(star)
        .join(returns, "transaction_id", "left")
        .groupBy("store_id")
        .agg(
            F.count("*").alias("sale_count"),
            F.count("returns").alias("returned_sales"),
            F.coalesce(F.sum("returns"), F.lit(0)).alias("return_count"),
            from_cents(F.sum("refund")).alias("total_refund"),
            *sum_measures("net"),
        )
    )
    return_rate = rounded_ratio(F.col("returned_sales"), F.col("sale_count"), 4)
    derived_columns = {
        "total_net_revenue": round_exact_amount("net"),
        "return_rate": return_rate,
    }
    return store_totals.withColumns(derived_columns).drop("net")


def store_distinct_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact distinct counts of customers, products and trading days per store.

    Spark deduplicates by shuffling on store and value together, which spreads a hot store across
    all tasks; only the partial counts are merged per store.
    """
    return (
        open_star(spark, source)
        .sales()
        .groupBy("store_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("customer_id").alias("distinct_customers"),
            F.count_distinct("product_id").alias("distinct_products"),
            F.count_distinct("transaction_date").alias("trading_days"),
        )
    )


def store_assortment(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct products sold by each store, in ascending order and without truncation.

    Deduplication shuffles on store and product, so a store's task receives at most one row per
    product, regardless of the store's sales volume.
    """
    store_products = (
        open_star(spark, source).sales().select("store_id", "product_id").distinct()
    )
    product_ids = F.sort_array(F.collect_list("product_id"))
    return store_products.groupBy("store_id").agg(
        F.count("product_id").cast("int").alias("product_count"),
        product_ids.alias("product_ids"),
    )


def store_running_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute row numbers and running net revenue per store, ordered by sale timestamp, then id.

    Large stores are range-partitioned by time so their rows can be numbered in parallel.
    """
    sales = sales_with_measures(open_star(spark, source))
    measures = {
        "sale_number": F.lit(1),
        "cents": F.col("net.cents"),
        "rest": F.col("net.rest"),
    }
    totals = running_totals(
        sales, ["transaction_ts", "transaction_id"], measures, ["store_id"]
    )
    revenue = round_amount_parts(F.col("cents"), F.col("rest")).alias(
        "running_net_revenue"
    )
    return totals.select("transaction_id", "store_id", "sale_number", revenue)


def top_customers_per_store(
    spark: SparkSession, source: Source, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each store's top ``k`` customers by net revenue, ignoring null store/customer ids."""
    sales = sales_with_measures(open_star(spark, source)).dropna(
        subset=["store_id", "customer_id"]
    )
    spend = net_revenue_by(sales, "store_id", "customer_id")
    top_k = top_per_group(
        spend, ["store_id"], descending_order("customer_id"), k, "customer_rank"
    )
    return top_k.select("store_id", "customer_rank", "customer_id", "total_net_revenue")


def store_reach_approx(
    spark: SparkSession, source: Source, error: float = 0.05
) -> DataFrame:
    """Estimate distinct customers and brands per store using fixed-size sketches.

    ``error`` is the relative standard error of the estimates.
    """
    return (
        open_star(spark, source)
        .sales("brand")
        .groupBy("store_id")
        .agg(
            F.count("*").alias("row_count"),
            F.approx_count_distinct("customer_id", error).alias("approx_customers"),
            F.approx_count_distinct("brand", error).alias("approx_brands"),
        )
    )


def store_basket_percentiles(
    spark: SparkSession, source: Source, accuracy: int = 10_000
) -> DataFrame:
    """Estimate each store's p50, p90 and p99 net sale amount using mergeable sketches.

    Each result is an observed value, with a relative rank error of at most ``1 / accuracy`` among
    the store's priced sales.
    """
    net = net_millicents() / (CENTS_PER_UNIT * MILLS_PER_UNIT)
    sales = (
        open_star(spark, source)
        .sales("discount_pct")
        .select("store_id", net.alias("net"))
    )
    sketch = F.percentile_approx("net", list(PERCENTILES.values()), accuracy)
    percentiles = (
        F.get(sketch, index).alias(name) for index, name in enumerate(PERCENTILES)
    )
    priced_count = F.count("net").alias("priced_sales")
    store_stats = (
        coalesce_for_sketches(sales).groupBy("store_id").agg(priced_count, *percentiles)
    )
    with scoped_settings(spark, unset_defaults(spark, _SKETCH_AGGREGATION_SETTINGS)):
        return materialize(store_stats, "percentiles")
