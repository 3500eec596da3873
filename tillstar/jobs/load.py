"""Jobs that load a source or synthetic star schema and its enriched sales into the warehouse."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.frames import union_with_label
from tillstar.plans.enrichment import enrich, amounts_to_cents
from tillstar.plans.quality import with_unknown_key
from tillstar.plans.segments import booked_total
from tillstar.plans.synthetic import (
    CHURN_CUTOFF,
    CHURNER_SHARE,
    HOT_SHARE,
    StarSize,
    generate_star,
)
from tillstar.session import run_concurrently
from tillstar.sources.schemas import (
    DIMENSIONS,
    ENRICHED_SALES,
    SALE_DATE,
    SALES,
    STORES,
    validate_and_select,
    get_column_names,
)
from tillstar.sources.star import Source, Star, open_star
from tillstar.sources.warehouse import (
    Warehouse,
    gather_dates,
    gather_sales,
    join_and_gather_dates,
)

FACT_TABLES = (SALES, ENRICHED_SALES)
STAR_TABLES = (*DIMENSIONS.values(), *FACT_TABLES)


def write_enriched_sales(
    star: Star, warehouse: Warehouse, enriched: DataFrame | None = None
) -> None:
    """Overwrite the enriched sales table with ``enriched``, or rebuild it from ``star``."""
    if enriched is None:
        df = enrich(star, arrange=gather_sales, join_and_arrange=join_and_gather_dates)
    else:
        df = gather_dates(enriched)
    warehouse.write_by_date(ENRICHED_SALES, df, gathered=True)


def store_facts(
    star: Star, warehouse: Warehouse, enriched: DataFrame | None = None
) -> None:
    """Overwrite the sales and enriched sales tables, building the latter if not provided.

    Newly built enriched sales contain every sale unchanged and partitioned by date, so sales are
    copied from them to avoid a second shuffle, unless duplicate dimension keys caused join fan-out.
    """
    write_enriched_sales(star, warehouse, enriched)
    partitioned_sales = warehouse.read(ENRICHED_SALES).select(*get_column_names(SALES))
    if enriched is None and partitioned_sales.count() == star.sales().count():
        warehouse.write_by_date(SALES, partitioned_sales, gathered=True)
    else:
        warehouse.write_by_date(SALES, star.sales())


def write_star(
    star: Star, warehouse: Warehouse, enriched: DataFrame | None = None
) -> None:
    """Validate all schemas, then write the four dimension tables and both fact tables.

    Only the fact tables are partitioned by date. Enriched sales are built if not provided.
    """
    if warehouse.backs(STORES, star.check().table(STORES)):
        raise ValueError("a warehouse cannot be loaded from itself")
    writes = [
        partial(store_facts, star, warehouse, enriched),
        *(
            partial(warehouse.write, name, star.table(name))
            for name in DIMENSIONS.values()
        ),
    ]
    run_concurrently(warehouse.spark, writes)


def load_missing_tables(star: Star, warehouse: Warehouse) -> None:
    """Load any missing dimension or fact tables from ``star`` into the warehouse."""

    def load_missing_facts() -> None:
        if not (star.has(ENRICHED_SALES) or any(map(warehouse.has, FACT_TABLES))):
            store_facts(star, warehouse)
        get_or_create_enriched_sales(star, warehouse)
        get_or_load_sales(star, warehouse)

    missing_dimensions = [
        name for name in DIMENSIONS.values() if not warehouse.has(name)
    ]
    writes = [
        partial(warehouse.write, name, star.table(name)) for name in missing_dimensions
    ]
    run_concurrently(warehouse.spark, [load_missing_facts, *writes])


def get_or_load_sales(star: Star, warehouse: Warehouse) -> DataFrame:
    """Return the warehouse's sales table, loading it from ``star`` if it does not exist."""
    if not warehouse.has(SALES):
        warehouse.write_by_date(SALES, star.sales())
    return validate_and_select(SALES, warehouse.read(SALES))


def get_or_create_enriched_sales(star: Star, warehouse: Warehouse) -> DataFrame:
    """Return the warehouse's enriched sales, copying or building them from ``star`` if missing."""
    if not warehouse.has(ENRICHED_SALES):
        enriched = star.table(ENRICHED_SALES) if star.has(ENRICHED_SALES) else None
        write_enriched_sales(star, warehouse, enriched)
    return validate_and_select(ENRICHED_SALES, warehouse.read(ENRICHED_SALES))


def enrich_sales(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the denormalized sales table, partitioned by date, and return it.

    Downstream jobs use it to slice sales and build features without joins.
    """
    warehouse = Warehouse(spark, target)
    write_enriched_sales(open_star(spark, source), warehouse)
    return warehouse.read(ENRICHED_SALES)


def build_sales_warehouse(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the star schema unchanged, add the enriched sales, and summarize the written tables.

    The summary has one row per dimension table and one per date for each fact table. Rows for the
    enriched sales also include net revenue and margin.
    """
    warehouse = Warehouse(spark, target)
    write_star(open_star(spark, source), warehouse)

    def summarize_table(table: str) -> DataFrame:
        df = warehouse.read(table)
        if table == ENRICHED_SALES:
            totals = map(booked_total, ("net_revenue", "gross_margin"))
            return (
                amounts_to_cents(df)
                .groupBy(SALE_DATE)
                .agg(*_shape_aggregates(df), *totals)
            )
        if table == SALES:
            return df.groupBy(SALE_DATE).agg(*_shape_aggregates(df))
        return df.agg(*_shape_aggregates(df))

    return union_with_label(
        "table_name", {table: summarize_table(table) for table in reversed(STAR_TABLES)}
    )


def generate_warehouse(
    spark: SparkSession,
    sales: int,
    customers: int,
    target: str | None = None,
    stores: int = StarSize.stores,
    products: int = StarSize.products,
    promotions: int = StarSize.promotions,
    hot_share: float = HOT_SHARE,
    churner_share: float = CHURNER_SHARE,
    cutoff: date = CHURN_CUTOFF,
) -> DataFrame:
    """Write a synthetic star schema of the given size for load tests and check the written tables.

    One store receives ``hot_share`` of the sales, and churned customers stop buying at ``cutoff``.
    The result has each table's shape and its number of orphan rows (unmatched foreign keys), which
    should be zero.
    """
    warehouse = Warehouse(spark, target)
    size = StarSize(sales, customers, stores, products, promotions)
    write_star(generate_star(spark, size, hot_share, churner_share, cutoff), warehouse)
    star = Star(warehouse.read)

    def summarize_table(table: str) -> DataFrame:
        df = warehouse.read(table)
        if table not in FACT_TABLES:
            return df.agg(
                *_shape_aggregates(df), F.lit(0).cast("long").alias("orphan_rows")
            )
        orphan_count = F.count("unknown_key").alias("orphan_rows")
        return with_unknown_key(star, df).agg(*_shape_aggregates(df), orphan_count)

    return union_with_label(
        "table_name", {table: summarize_table(table) for table in STAR_TABLES}
    )


def generate_star_warehouse(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write a synthetic star schema with the same number of sales and customers as the source."""
    size = StarSize.like(open_star(spark, source))
    return generate_warehouse(spark, size.sales, size.customers, target)


def _shape_aggregates(df: DataFrame) -> list[Column]:
    return [
        F.lit(len(df.columns)).alias("column_count"),
        F.count("*").alias("row_count"),
    ]
