"""Business metrics based on unrounded net revenue.

Sales are not filtered by amount, null amounts are ignored, and each total is rounded once.
Grouping values are not normalized, and sales with unmatched keys fall into a null group.

Metrics are defined over additive measures, so individual sales and subtotals give the same result.
``business_metrics`` relies on this to compute seven metrics from a single scan.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.amounts import cost_cents, discount_mills, gross_cents
from tillstar.functions.money import (
    CENTS_PER_UNIT,
    MILLS_PER_UNIT,
    to_exact_amount,
    exact_to_millicents,
    exact_sum,
    from_cents,
    round_exact_amount,
    rounded_ratio,
)
from tillstar.operators.frames import union_with_label
from tillstar.sources.schemas import CUSTOMERS, SALE_DATE
from tillstar.sources.scratch import materialize
from tillstar.sources.star import Source, Star, open_star

NO_PROMOTION = "no_promotion"
DEFAULT_TOP_K = 10
STORE_ATTRIBUTES = ("country", "region", "store_type")

# Aggregate function for each measure added by ``with_measures``.
_MEASURE_AGGREGATORS = {
    "lines": F.sum,
    "priced_lines": F.sum,
    "gross": F.sum,
    "discount": exact_sum,
    "net": exact_sum,
    "margin": exact_sum,
}


def with_measures(sales: DataFrame) -> DataFrame:
    """Add the additive measure columns to ``sales``, which must include ``discount_pct``.

    ``lines`` and ``priced_lines`` count sales and ``gross`` is in cents. ``discount``, ``net`` and
    ``margin`` (added only if ``unit_cost`` is present) are exact amounts. Spark prunes unused measures.
    """
    gross = F.col("gross")
    discount = F.col("discount")
    net = gross * MILLS_PER_UNIT - discount
    measures = {
        "lines": F.lit(1),
        "priced_lines": gross.isNotNull().cast("int"),
        "discount": to_exact_amount(discount),
        "net": to_exact_amount(net),
    }
    if "unit_cost" in sales.columns:
        sales = sales.withColumn("cost", cost_cents())
        measures["margin"] = to_exact_amount(net - F.col("cost") * MILLS_PER_UNIT)
    sales_with_gross = sales.withColumn("gross", gross_cents())
    return sales_with_gross.withColumn(
        "discount", gross * discount_mills()
    ).withColumns(measures)


def sales_with_measures(star: Star, *attributes: str) -> DataFrame:
    """Return sales with the given dimension attributes and the additive measures."""
    return with_measures(star.sales("discount_pct", *attributes))


def sum_measures(*measures: str) -> list[Column]:
    """Return a sum aggregate for each measure, aliased to the measure name."""
    return [_MEASURE_AGGREGATORS[name](name).alias(name) for name in measures]


def net_revenue_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Compute ``total_net_revenue`` by ``keys`` from sale-level measures or their subtotals."""
    totals = rows.groupBy(*keys).agg(*sum_measures("net"))
    return totals.select(*keys, round_exact_amount("net").alias("total_net_revenue"))


def descending_order(key: str, measure: str = "total_net_revenue") -> list[Column]:
    """Return sort expressions for ``measure`` descending, then ``key`` ascending, nulls last."""
    return [F.desc_nulls_last(measure), F.asc_nulls_last(key)]


def promotion_group() -> Column:
    """Return ``promotion_type`` with nulls replaced by ``NO_PROMOTION``."""
    return F.coalesce("promotion_type", F.lit(NO_PROMOTION)).alias("promotion_type")


def top_stores_by_revenue(
    star: Star, rows: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` stores by net revenue from sale-level measures or their subtotals.

    Store attributes are joined after aggregation.
    """
    stores = star.describe_totals(
        net_revenue_by(rows, "store_id"), "store_id", *STORE_ATTRIBUTES
    )
    return stores.orderBy(*descending_order("store_id")).limit(k)


def revenue_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Compute net revenue per store region, highest first."""
    return _ranked_revenue(
        sales_with_measures(open_star(spark, source), "region"), "region"
    )


def revenue_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Compute net revenue per product category, highest first."""
    return _ranked_revenue(
        sales_with_measures(open_star(spark, source), "category"), "category"
    )


def margin_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Compute net revenue, gross margin and margin rate per category, highest margin first.

    Sales with a null cost contribute to revenue only. The rate is computed from unrounded totals.
    """
    return _margin_by_category(
        sales_with_measures(open_star(spark, source), "category", "unit_cost")
    )


def avg_basket_value(spark: SparkSession, source: Source) -> DataFrame:
    """Compute average net revenue per basket, where a basket is one sale with non-null amounts."""
    return _avg_basket_value(sales_with_measures(open_star(spark, source)))


def daily_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily net revenue in date order, omitting dates without sales."""
    return _daily_revenue(sales_with_measures(open_star(spark, source)))


def top_stores(
    spark: SparkSession, source: Source, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` stores by net revenue, with their attributes."""
    star = open_star(spark, source)
    return top_stores_by_revenue(star, sales_with_measures(star), k)


def promotion_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute sale count, gross revenue, discount and net revenue per promotion type.

    Results are sorted by net revenue, highest first.
    """
    return _promotion_metrics(
        sales_with_measures(open_star(spark, source), "promotion_type")
    )


def revenue_by_loyalty_tier(spark: SparkSession, source: Source) -> DataFrame:
    """Compute net revenue per loyalty tier, highest first, excluding unmatched customers.

    Sales are aggregated per customer before joining the large customer table, which avoids join
    skew and reuses the aggregation's partitioning.
    """
    star = open_star(spark, source)
    customer_totals = (
        sales_with_measures(star).groupBy("customer_id").agg(*sum_measures("net"))
    )
    return _ranked_revenue(
        customer_totals.join(star.table(CUSTOMERS), "customer_id"), "loyalty_tier"
    )


def top_customers(
    spark: SparkSession, source: Source, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` customers by net revenue, with their attributes (null if unmatched)."""
    star = open_star(spark, source)
    sort_order = descending_order("customer_id")
    revenue = round_exact_amount("net").alias("total_net_revenue")
    customer_totals = (
        sales_with_measures(star)
        .dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(F.count("*").alias("transaction_count"), *sum_measures("net"))
        .select("customer_id", "transaction_count", revenue)
    )
    top_k_customers = materialize(
        customer_totals.orderBy(*sort_order).limit(k), "top-customers"
    )
    # Push a filter on the k IDs down to the scan so the outer join does not shuffle every customer.
    customer_ids = [
        row.customer_id for row in top_k_customers.select("customer_id").collect()
    ]
    attributes = star.table(CUSTOMERS).filter(F.col("customer_id").isin(customer_ids))
    return (
        top_k_customers.join(attributes, "customer_id", "left")
        .orderBy(*sort_order)
        .limit(k)
    )


def business_metrics(spark: SparkSession, star: Star) -> dict[str, DataFrame]:
    """Return all eight metrics by name, each with its own schema and ordering, from two scans."""
    # Category and promotion type have low cardinality per day, so they share a grouping set with
    # the date. Each sale is then aggregated twice instead of four times.
    segment_columns = ("category", SALE_DATE, "promotion_type")
    subtotals = (
        sales_with_measures(star, "category", "unit_cost", "promotion_type")
        .groupingSets([["store_id"], segment_columns], "store_id", *segment_columns)
        .agg(
            F.grouping("store_id").alias("all_stores"),
            *sum_measures(*_MEASURE_AGGREGATORS)
        )
    )
    subtotals = materialize(subtotals, "subtotals")
    by_store, by_segment = (
        subtotals.filter(F.col("all_stores") == flag) for flag in (0, 1)
    )
    by_region = star.describe_totals(by_store, "store_id", "region")
    return {
        "revenue_by_region": _ranked_revenue(by_region, "region"),
        "revenue_by_category": _ranked_revenue(by_segment, "category"),
        "margin_by_category": _margin_by_category(by_segment),
        "avg_basket_value": _avg_basket_value(by_segment),
        "daily_revenue": _daily_revenue(by_segment),
        "top_stores": top_stores_by_revenue(star, by_store),
        "promotion_performance": _promotion_metrics(by_segment),
        "revenue_by_loyalty_tier": revenue_by_loyalty_tier(spark, star),
    }


def to_long_format(metrics: dict[str, DataFrame]) -> DataFrame:
    """Unpivot ``business_metrics`` into one table of ``metric, group_key, measure, value``."""

    def unpivot_metric(metric: DataFrame) -> DataFrame:
        # If a metric has multiple columns, the first is its grouping key.
        columns = list(metric.columns)
        group_key = F.col(columns.pop(0)) if len(columns) > 1 else F.lit(None)
        measures = [name for name in columns if name not in STORE_ATTRIBUTES]
        values = [F.col(name).cast("double") for name in measures]
        wide_metric = metric.select(
            group_key.cast("string").alias("group_key"), *values
        )
        return wide_metric.unpivot("group_key", measures, "measure", "value")

    return union_with_label(
        "metric", {name: unpivot_metric(metric) for name, metric in metrics.items()}
    )


def _ranked_revenue(rows: DataFrame, key: str) -> DataFrame:
    return net_revenue_by(rows, key).orderBy(*descending_order(key))


def _margin_by_category(rows: DataFrame) -> DataFrame:
    margin_rate = rounded_ratio(
        exact_to_millicents("margin"), exact_to_millicents("net"), 4
    )
    return (
        rows.groupBy("category")
        .agg(*sum_measures("net", "margin"))
        .select(
            "category",
            round_exact_amount("net").alias("total_net_revenue"),
            round_exact_amount("margin").alias("gross_margin"),
            margin_rate.alias("gross_margin_pct"),
        )
        .orderBy(*descending_order("category", "gross_margin"))
    )


def _avg_basket_value(rows: DataFrame) -> DataFrame:
    mean = rounded_ratio(
        exact_to_millicents("net"),
        F.col("priced_lines") * CENTS_PER_UNIT * MILLS_PER_UNIT,
        2,
    )
    return rows.agg(*sum_measures("net", "priced_lines")).select(
        mean.alias("avg_basket_value")
    )


def _daily_revenue(rows: DataFrame) -> DataFrame:
    daily_totals = net_revenue_by(rows, SALE_DATE)
    return daily_totals.withColumnRenamed(
        "total_net_revenue", "daily_net_revenue"
    ).orderBy(SALE_DATE)


def _promotion_metrics(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(promotion_group())
        .agg(*sum_measures("lines", "gross", "discount", "net"))
        .select(
            "promotion_type",
            F.col("lines").alias("transaction_lines"),
            from_cents(F.col("gross")).alias("gross_revenue"),
            round_exact_amount("discount").alias("total_discount"),
            round_exact_amount("net").alias("net_revenue"),
        )
        .orderBy(*descending_order("promotion_type", "net_revenue"))
    )
