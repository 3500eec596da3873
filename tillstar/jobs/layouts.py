"""Jobs that optimize table layout for reads: date partitioning, bucketing and range clustering."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.jobs.load import get_or_create_enriched_sales
from tillstar.operators.lookup import bucketed_join
from tillstar.plans.segments import revenue_between
from tillstar.session import run_concurrently
from tillstar.sources.schemas import CUSTOMERS, SALE_DATE, SALES
from tillstar.sources.star import Source, open_star
from tillstar.sources.warehouse import Warehouse

CUSTOMER_TIERS = "customer_tiers"
BUCKETED_SALES = "fact_sales_bucketed"
BUCKETED_CUSTOMERS = "dim_customer_bucketed"
CLUSTERED_SALES = "fact_sales_clustered"


def overwrite_table(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the customers, overwrite the table with only IDs and tiers, and return the result.

    This simulates rerunning a job after a schema change: both data and schema are overwritten
    under the same name, with no need to drop the table first.
    """
    customers = open_star(spark, source).table(CUSTOMERS)
    warehouse = Warehouse(spark, target)
    warehouse.write(CUSTOMER_TIERS, customers)
    warehouse.write(CUSTOMER_TIERS, customers.select("customer_id", "loyalty_tier"))
    return warehouse.read(CUSTOMER_TIERS)


def revenue_for_date_range(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first: date = date(2024, 7, 1),
    last: date = date(2024, 9, 30),
) -> DataFrame:
    """Sum revenue and margin by region and category, pruning enriched sales partitions by date."""
    enriched = get_or_create_enriched_sales(
        open_star(spark, source), Warehouse(spark, target)
    )
    return revenue_between(enriched, first, last)


def bucketed_customer_join(
    spark: SparkSession, source: Source, target: str | None = None, buckets: int = 32
) -> DataFrame:
    """Write sales and customers bucketed by the join key, then join them without a shuffle.

    The shuffle happens once, at write time. The join runs one task per bucket, so use at least as
    many buckets as the cluster has cores. Sales with no matching customer are dropped.
    """
    star = open_star(spark, source)
    warehouse = Warehouse(spark, target)
    tables = {
        BUCKETED_SALES: star.table(SALES),
        BUCKETED_CUSTOMERS: star.table(CUSTOMERS),
    }
    write = partial(warehouse.write_bucketed, key="customer_id", buckets=buckets)
    run_concurrently(spark, [partial(write, name, df) for name, df in tables.items()])

    sales, customers = map(warehouse.read, tables)
    return bucketed_join(sales, customers, "customer_id", buckets).select(
        "transaction_id",
        "customer_id",
        SALE_DATE,
        "quantity",
        "unit_price",
        "loyalty_tier",
        "signup_date",
    )


def write_sales_clustered(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write sales clustered by customer so that selective customer lookups skip most files."""
    warehouse = Warehouse(spark, target)
    sales = open_star(spark, source).sales()
    warehouse.write_clustered(CLUSTERED_SALES, sales, ["customer_id", "transaction_id"])
    return warehouse.read(CLUSTERED_SALES)
