"""Deterministic load-test data of any size, with a hot store and injected churn.

Every pseudorandom value is derived from the row id alone, so generation needs no shuffle and
produces the same rows on any cluster.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.draws import (
    bernoulli,
    uniform_choice,
    uniform_decimal,
    uniform_integer,
)
from tillstar.sources.schemas import (
    CUSTOMERS,
    PRODUCTS,
    PROMOTIONS,
    SALE_DATE,
    SALES,
    STORES,
)
from tillstar.sources.star import Source, Star, open_star

# Possible values for the generated categorical columns.
COUNTRIES = ("US", "CA", "MX", "UK", "DE", "FR", "JP")
REGIONS = ("North", "South", "East", "West", "Central")
STORE_TYPES = ("flagship", "standard", "outlet", "popup")
CATEGORIES = (
    "electronics",
    "apparel",
    "grocery",
    "home",
    "toys",
    "beauty",
    "sports",
    "books",
)
LOYALTY_TIERS = ("bronze", "silver", "gold", "platinum")
PROMOTION_TYPES = ("bogo", "percent_off", "flat_off", "clearance", "loyalty")
BRAND_COUNT = 100

# Inclusive ranges for the generated numeric columns.
UNIT_COST_RANGE = (1.00, 191.00)
UNIT_PRICE_RANGE = (10.00, 500.00)
DISCOUNT_RANGE = (0.000, 0.500)
QUANTITY_RANGE = (1, 10)

# Signup and sales periods: start date and length in days.
SIGNUP_START, SIGNUP_DAYS = date(2018, 1, 1), 2920
SALES_START, SALES_DAYS = date(2024, 1, 1), 365

# Injected patterns: one hot store, promotions on some sales, and customer churn.
HOT_STORE, HOT_SHARE = 1, 0.5
PROMOTED_SHARE = 0.3
CHURNER_SHARE = 0.2
CHURN_CUTOFF = date(2024, 7, 1)

_SECONDS_PER_DAY = 24 * 60 * 60
_ROWS_PER_TASK = (20_000, 2_000_000)


@dataclass(frozen=True)
class StarSize:
    """Row counts of the generated tables; ``sales`` is the count before churn is injected."""

    sales: int
    customers: int
    stores: int = 200
    products: int = 5000
    promotions: int = 50

    def __post_init__(self):
        if self.stores < 2 or min(self.products, self.promotions) < 1:
            raise ValueError("a star needs two stores, a product and a promotion")
        if self.sales and self.customers < 1:
            raise ValueError("sales cannot be generated without customers")

    @classmethod
    def like(cls, star: Star) -> "StarSize":
        """Return a size matching the sales and customer counts of an existing star schema."""
        return cls(star.table(SALES).count(), star.table(CUSTOMERS).count())


def stores(spark: SparkSession, count: int) -> DataFrame:
    """Generate stores with independently sampled country, region and type."""
    return _generate_ids(spark, count).select(
        F.col("id").alias("store_id"),
        uniform_choice("id", "country", COUNTRIES).alias("country"),
        uniform_choice("id", "region", REGIONS).alias("region"),
        uniform_choice("id", "store_type", STORE_TYPES).alias("store_type"),
    )


def products(spark: SparkSession, count: int) -> DataFrame:
    """Generate products with independently sampled category, brand and cost."""
    brand_id = uniform_integer("id", "brand", 0, BRAND_COUNT - 1)
    return _generate_ids(spark, count).select(
        F.col("id").alias("product_id"),
        uniform_choice("id", "category", CATEGORIES).alias("category"),
        F.format_string("brand_%d", brand_id).alias("brand"),
        uniform_decimal("id", "unit_cost", *UNIT_COST_RANGE, places=2).alias(
            "unit_cost"
        ),
    )


def customers(spark: SparkSession, count: int) -> DataFrame:
    """Generate customers with independently sampled loyalty tier and signup date."""
    offset_days = uniform_integer("id", "signup_date", 0, SIGNUP_DAYS - 1).cast("int")
    return _generate_ids(spark, count).select(
        F.col("id").alias("customer_id"),
        uniform_choice("id", "loyalty_tier", LOYALTY_TIERS).alias("loyalty_tier"),
        F.date_add(F.lit(SIGNUP_START), offset_days).alias("signup_date"),
    )


def promotions(spark: SparkSession, count: int) -> DataFrame:
    """Generate promotions with independently sampled type and discount."""
    return _generate_ids(spark, count).select(
        F.col("id").alias("promotion_id"),
        uniform_choice("id", "promotion_type", PROMOTION_TYPES).alias("promotion_type"),
        uniform_decimal("id", "discount_pct", *DISCOUNT_RANGE, places=3).alias(
            "discount_pct"
        ),
    )


def sales(
    spark: SparkSession, size: StarSize, hot_share: float = HOT_SHARE
) -> DataFrame:
    """Generate sales with foreign keys valid for ``size``, assigning ``hot_share`` to one store."""
    other_store = uniform_integer("id", "store_id", HOT_STORE + 1, size.stores)
    store_id = F.when(bernoulli("id", "hot_store", hot_share), HOT_STORE).otherwise(
        other_store
    )
    promotion_id = uniform_integer("id", "promotion_id", 1, size.promotions)
    offset_seconds = uniform_integer(
        "id", "transaction_ts", 0, SALES_DAYS * _SECONDS_PER_DAY - 1
    )
    timestamp = F.timestamp_add(
        "SECOND", offset_seconds, F.lit(SALES_START).cast("timestamp_ntz")
    )
    sales_df = _generate_ids(spark, size.sales).select(
        F.col("id").alias("transaction_id"),
        store_id.alias("store_id"),
        uniform_integer("id", "product_id", 1, size.products).alias("product_id"),
        uniform_integer("id", "customer_id", 1, max(1, size.customers)).alias(
            "customer_id"
        ),
        F.when(bernoulli("id", "promoted", PROMOTED_SHARE), promotion_id).alias(
            "promotion_id"
        ),
        uniform_integer("id", "quantity", *QUANTITY_RANGE)
        .cast("int")
        .alias("quantity"),
        uniform_decimal("id", "unit_price", *UNIT_PRICE_RANGE, places=2).alias(
            "unit_price"
        ),
        timestamp.alias("transaction_ts"),
    )
    return sales_df.withColumn(SALE_DATE, F.col("transaction_ts").cast("date"))


def with_hot_store(
    rows: DataFrame, store: int = HOT_STORE, share: float = HOT_SHARE
) -> DataFrame:
    """Reassign a random ``share`` of sales to ``store``, adding a flag and the original store."""
    is_moved = bernoulli("transaction_id", "moved", share)
    original_store_id = F.col("store_id")
    return rows.withColumns(
        {
            "original_store_id": original_store_id,
            "store_id": F.when(is_moved, store).otherwise(original_store_id),
            "is_moved": is_moved,
        }
    )


def with_churn(
    rows: DataFrame, fraction: float = CHURNER_SHARE, cutoff: date = CHURN_CUTOFF
) -> DataFrame:
    """Drop sales on or after ``cutoff`` for a random ``fraction`` of customers.

    Sampling is per customer. Sampling per sale would reduce every customer's activity equally and
    leave no churn signal for a model to learn.
    """
    is_churner = F.col("customer_id").isNotNull() & bernoulli(
        "customer_id", "churner", fraction
    )
    return rows.filter(~(is_churner & (F.col(SALE_DATE) >= cutoff)))


def generate_star(
    spark: SparkSession,
    size: StarSize,
    hot_share: float = HOT_SHARE,
    churner_share: float = CHURNER_SHARE,
    cutoff: date = CHURN_CUTOFF,
) -> Star:
    """Generate a complete star schema of the given size, with a hot store and injected churn."""
    tables = {
        STORES: stores(spark, size.stores),
        PRODUCTS: products(spark, size.products),
        CUSTOMERS: customers(spark, size.customers),
        PROMOTIONS: promotions(spark, size.promotions),
        SALES: with_churn(sales(spark, size, hot_share), churner_share, cutoff),
    }
    return Star(tables.__getitem__)


def generate_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Generate synthetic customers matching the source's customer count."""
    return customers(spark, open_star(spark, source).table(CUSTOMERS).count())


def generate_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Generate synthetic sales using the source's sales and customer counts."""
    return sales(spark, StarSize.like(open_star(spark, source)))


def inject_hot_store(
    spark: SparkSession,
    source: Source,
    store: int = HOT_STORE,
    share: float = HOT_SHARE,
) -> DataFrame:
    """Reassign a share of sales to one store for skew testing; return old and new store ids."""
    skewed_sales = with_hot_store(open_star(spark, source).sales(), store, share)
    return skewed_sales.select(
        "transaction_id", "original_store_id", "store_id", "is_moved"
    )


def inject_churn(
    spark: SparkSession,
    source: Source,
    fraction: float = CHURNER_SHARE,
    cutoff: date = CHURN_CUTOFF,
) -> DataFrame:
    """Inject churn into the source's sales to test that the features and model detect it."""
    return with_churn(open_star(spark, source).sales(), fraction, cutoff)


def _generate_ids(spark: SparkSession, count: int) -> DataFrame:
    """Generate ``id`` from 1 to ``count``, using all cores within the rows-per-task bounds."""
    min_rows, max_rows = _ROWS_PER_TASK
    rows_per_task = min(
        max(count / spark.sparkContext.defaultParallelism, min_rows), max_rows
    )
    return spark.range(
        1, count + 1, numPartitions=max(1, math.ceil(count / rows_per_task))
    )
