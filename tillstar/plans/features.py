"""Customer features: one row per purchasing customer, based on amounts rounded per sale.

Each feature group is a list of aggregate expressions, so any combination needs one scan and one
shuffle, plus a narrow initial scan for the snapshot date and the values to encode. Map-side partial
aggregation prevents a high-volume customer from overloading a single task. Guest sales produce no
feature row, but are included when determining the snapshot date.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.amounts import discount_mills
from tillstar.functions.money import (
    MILLS_PER_UNIT,
    divide_rounded,
    from_cents,
    rounded_ratio,
)
from tillstar.operators.codebook import Codebook, packed_sort_key
from tillstar.plans.enrichment import with_booked_amounts, amounts_to_cents
from tillstar.reporting import log
from tillstar.sources.schemas import (
    AMOUNTS,
    CUSTOMER_FEATURES,
    CUSTOMERS,
    SALE_DATE,
    get_column_names,
)
from tillstar.sources.scratch import materialize
from tillstar.sources.star import Source, Star, open_star

# Customers inactive for more than this many days are labeled as churned.
CHURN_DAYS = 60

RECENCY = "days_since_last_purchase"

# Dimension attributes required by ``purchase_aggregates``.
_AMOUNT_ATTRIBUTES = ("unit_cost", "discount_pct")
PURCHASE_ATTRIBUTES = ("category", "brand", "promotion_type", *_AMOUNT_ATTRIBUTES)

_DIVERSITY_FEATURES = {
    "distinct_categories": "category",
    "distinct_brands": "brand",
    "distinct_stores": "store_id",
    "distinct_promotion_types": "promotion_type",
}
# Related columns share a grouping set, so each sale expands to three rows instead of six.
_RELATED_ATTRIBUTES = (
    ("store_id", "region"),
    ("category", "brand"),
    ("promotion_type", "loyalty_tier"),
)

# Input columns required by ``features_from_enriched``.
FEATURE_INPUTS = (
    *("transaction_id", "customer_id", SALE_DATE, "quantity", "discount_pct"),
    *("region", "loyalty_tier", *_DIVERSITY_FEATURES.values(), *AMOUNTS),
)

# Builds a distinct-count aggregate for the given column name.
DistinctCounter = Callable[[str], Column]


def snapshot_date(rows: DataFrame, date_column: str = SALE_DATE) -> date | None:
    """Return the latest date in the data, used instead of the current date for reproducibility."""
    return rows.agg(F.max(date_column)).first()[0]


def aggregate_by_customer(sales: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate sales by customer, excluding null customer IDs."""
    return (
        sales.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*aggregates)
    )


def transaction_count() -> Column:
    """Count a customer's sales, including those with null amounts."""
    return F.count("*").alias("transaction_count")


def spend_aggregates() -> list[Column]:
    """Return aggregates for booked totals, transaction count, average value and margin rate."""
    revenue = F.sum("net_revenue")
    margin = F.sum("gross_margin")
    return [
        from_cents(F.sum("gross_revenue")).alias("total_gross_revenue"),
        from_cents(F.sum("discount_amount")).alias("total_discount"),
        from_cents(revenue).alias("total_revenue"),
        from_cents(F.sum("cost")).alias("total_cost"),
        from_cents(margin).alias("total_gross_margin"),
        F.sum("quantity").alias("total_quantity"),
        transaction_count(),
        from_cents(divide_rounded(revenue, F.count("*"))).alias(
            "avg_transaction_value"
        ),
        rounded_ratio(margin, revenue, 4).alias("gross_margin_pct"),
    ]


def promotion_aggregates() -> list[Column]:
    """Return aggregates for promoted sale count and share, and average discount over all sales."""
    total_count = F.count("*")
    promoted_count = F.count("promotion_type")
    return [
        promoted_count.alias("promoted_transaction_count"),
        rounded_ratio(promoted_count, total_count, 4).alias("promo_transaction_pct"),
        rounded_ratio(F.sum(discount_mills()), total_count * MILLS_PER_UNIT, 4).alias(
            "avg_discount_pct"
        ),
    ]


def diversity_aggregates(count_distinct: DistinctCounter) -> list[Column]:
    """Return distinct-count aggregates for category, brand, store and promotion type.

    At cardinalities of a few hundred, exact codebook counts use far less memory than four sketches.
    Sketches are only worthwhile with thousands of distinct values per customer.
    """
    return [
        count_distinct(column).alias(name)
        for name, column in _DIVERSITY_FEATURES.items()
    ]


def date_aggregates() -> list[Column]:
    """Return aggregates for the first and last purchase dates."""
    return [
        F.min(SALE_DATE).alias("first_purchase_date"),
        F.max(SALE_DATE).alias("last_purchase_date"),
    ]


def primary_region(codebook: Codebook, bounds: Sequence[int | None] = ()) -> Column:
    """Return a customer's earliest non-null region, breaking ties by lowest transaction ID."""
    sort_key = packed_sort_key(F.unix_date(SALE_DATE), F.col("transaction_id"), bounds)
    region_sort_key = F.when(F.col("region").isNotNull(), sort_key)
    return codebook.choose(
        "region", lambda region: F.min_by(region, region_sort_key)
    ).alias("primary_region")


def purchase_aggregates(count_distinct: DistinctCounter) -> list[Column]:
    """Return aggregates for all numeric features that do not depend on the snapshot date."""
    return [
        *spend_aggregates(),
        *promotion_aggregates(),
        *diversity_aggregates(count_distinct),
        *date_aggregates(),
    ]


def with_snapshot_features(
    customers: DataFrame, snapshot: date | None, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Derive tenure, recency and the churn label from the first and last purchase dates."""
    snapshot_col = F.lit(snapshot).cast("date")
    recency = F.datediff(snapshot_col, "last_purchase_date")
    return customers.withColumns(
        {
            "customer_tenure_days": F.datediff(snapshot_col, "first_purchase_date"),
            RECENCY: recency,
            "churn_label": (recency > churn_days).cast("int"),
        }
    )


def build_feature_table(customers: DataFrame, snapshot: date | None) -> DataFrame:
    """Build the 24-column feature table from per-customer aggregates."""
    return with_snapshot_features(customers, snapshot).select(
        *get_column_names(CUSTOMER_FEATURES)
    )


def features_from_enriched(
    enriched_sales: DataFrame,
    snapshot: date | None = None,
    approximate: bool = False,
    origin: Star | None = None,
) -> DataFrame:
    """Build the feature table from enriched sales, as of ``snapshot`` or the latest sale date.

    Pass the source star schema as ``origin`` if it is available and unchanged since enrichment.
    Distinct attribute values are then read from its dimension tables instead of the sales.
    """
    encoded_columns = (
        "region",
        "loyalty_tier",
        *(() if approximate else _DIVERSITY_FEATURES.values()),
    )
    if origin is None:
        profile = _SalesProfile(
            enriched_sales, [encoded_columns] if approximate else _RELATED_ATTRIBUTES
        )
        codebook = Codebook.learn(profile.values.select(*encoded_columns))
    else:
        profile = _SalesProfile(enriched_sales, [["store_id"]])
        codebook = _build_codebook(origin, encoded_columns, profile.values)
    snapshot = snapshot or profile.snapshot
    log.info("Customer features are as of %s", snapshot)

    aggregates = [
        *purchase_aggregates(
            F.approx_count_distinct if approximate else codebook.count_distinct
        ),
        primary_region(codebook, profile.extremes),
        codebook.choose("loyalty_tier", F.max).alias("loyalty_tier"),
    ]
    customers = aggregate_by_customer(
        codebook.encode(amounts_to_cents(enriched_sales), encoded_columns), *aggregates
    )
    return build_feature_table(customers, snapshot)


def features_from_star(star: Star) -> DataFrame:
    """Build the feature table from the raw star schema, joining customers after aggregation."""
    profile = _SalesProfile(star.sales(), [["store_id"]])
    encoded_columns = ["region", *_DIVERSITY_FEATURES.values()]
    sales, codebook = _encode_sales(
        star, encoded_columns, *_AMOUNT_ATTRIBUTES, stores=profile.values
    )
    region = primary_region(codebook, profile.extremes)
    customers = aggregate_by_customer(
        with_booked_amounts(sales),
        *purchase_aggregates(codebook.count_distinct),
        region
    )
    customers = star.describe_totals(customers, "customer_id", "loyalty_tier")
    return build_feature_table(customers, profile.snapshot)


def numeric_features(star: Star) -> DataFrame:
    """Compute all features except tier and region, without reading the store or customer tables."""
    profile = _SalesProfile(star.sales(), [["store_id"]])
    encoded_columns = _DIVERSITY_FEATURES.values()
    sales, codebook = _encode_sales(
        star, encoded_columns, *_AMOUNT_ATTRIBUTES, stores=profile.values
    )
    customers = aggregate_by_customer(
        with_booked_amounts(sales), *purchase_aggregates(codebook.count_distinct)
    )
    return with_snapshot_features(customers, profile.snapshot)


def revenue_and_recency(star: Star) -> DataFrame:
    """Compute transaction count, total revenue, recency and the churn label per customer."""
    revenue = from_cents(F.sum("net_revenue")).alias("total_revenue")
    sales = with_booked_amounts(star.sales("discount_pct"))
    customers = aggregate_by_customer(
        sales, transaction_count(), revenue, *date_aggregates()
    )
    return with_snapshot_features(customers, snapshot_date(star.sales()))


def spend_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute spend, cost and margin totals, average sale value and margin rate per customer."""
    sales = with_booked_amounts(
        open_star(spark, source).sales("unit_cost", "discount_pct")
    )
    return aggregate_by_customer(sales, *spend_aggregates())


def promotion_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute promotion usage and average discount per customer."""
    sales = open_star(spark, source).sales("promotion_type", "discount_pct")
    return aggregate_by_customer(sales, transaction_count(), *promotion_aggregates())


def diversity_features(
    spark: SparkSession, source: Source, approximate: bool = False
) -> DataFrame:
    """Count distinct categories, brands, stores and promotion types per customer."""
    sales, codebook = _encode_sales(
        open_star(spark, source), _DIVERSITY_FEATURES.values()
    )
    count_distinct = F.approx_count_distinct if approximate else codebook.count_distinct
    return aggregate_by_customer(sales, *diversity_aggregates(count_distinct))


def static_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return each purchasing customer's loyalty tier and primary (first purchase) region."""
    star = open_star(spark, source)
    sales, codebook = _encode_sales(star, ["region"])
    regions = aggregate_by_customer(sales, primary_region(codebook))
    customers = star.describe_totals(regions, "customer_id", "loyalty_tier")
    return customers.select("customer_id", "loyalty_tier", "primary_region")


def recency_features(
    spark: SparkSession, source: Source, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Compute tenure, recency and the churn label per customer, as of the latest sale date."""
    sales = open_star(spark, source).sales()
    snapshot = snapshot_date(sales)
    snapshot_col = F.lit(snapshot).cast("date").alias("snapshot_date")
    return with_snapshot_features(
        aggregate_by_customer(sales, snapshot_col, *date_aggregates()),
        snapshot,
        churn_days,
    )


def features_with_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Left-join activity features onto the customer table; customers without sales get nulls."""
    star = open_star(spark, source)
    activity = revenue_and_recency(star).select(
        "customer_id", "transaction_count", "total_revenue", RECENCY, "churn_label"
    )
    return star.table(CUSTOMERS).join(activity, "customer_id", "left")


class _SalesProfile:
    """Distinct values, snapshot date and sort key bounds, from one scan before aggregation."""

    def __init__(self, sales: DataFrame, grouping_sets: Sequence[Sequence[str]]):
        grouped = sales.groupingSets(
            grouping_sets, *(name for group in grouping_sets for name in group)
        ).agg(
            F.min(SALE_DATE).alias("first"),
            F.max(SALE_DATE).alias("last"),
            F.min("transaction_id").alias("low"),
            F.max("transaction_id").alias("high"),
        )
        self.values = materialize(grouped, "outline")
        min_date, max_date = F.min("first"), F.max("last")
        self.snapshot, *self.extremes = self.values.agg(
            max_date,
            F.unix_date(min_date),
            F.unix_date(max_date),
            F.min("low"),
            F.max("high"),
        ).first()


def _encode_sales(
    star: Star,
    encoded_columns: Collection[str],
    *passthrough_columns: str,
    stores: DataFrame | None = None
) -> tuple[DataFrame, Codebook]:
    """Return sales with dictionary-encoded and passthrough attributes, along with the codebook.

    Attributes are encoded in their dimension tables, so each lookup runs once per product or store
    instead of once per sale. Store IDs may be missing from the dimension, so they are only encoded
    when ``stores`` provides the IDs present in the sales.
    """
    codebook = _build_codebook(star, encoded_columns, stores)
    sales = star.sales(
        *encoded_columns,
        *passthrough_columns,
        prepare=lambda df: codebook.encode(df, df.columns[1:])
    )
    return codebook.encode(sales, ["store_id"]), codebook


def _build_codebook(
    star: Star, encoded_columns: Collection[str], stores: DataFrame | None
) -> Codebook:
    """Build a codebook from the dimension values of ``encoded_columns`` and IDs in ``stores``."""
    domains = star.domains(*(name for name in encoded_columns if name != "store_id"))
    return Codebook.learn(
        *domains, *([] if stores is None else [stores.select("store_id")])
    )
