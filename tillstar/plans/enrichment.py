"""The enriched sales table: every sale with its dimension attributes and five booked amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.amounts import booked_discount_cents, cost_cents, gross_cents
from tillstar.functions.money import from_cents, to_cents
from tillstar.sources.schemas import AMOUNTS, ENRICHED_SALES, get_column_names
from tillstar.sources.star import Join, Star, Transform, unchanged

ATTRIBUTES = (
    "country",
    "region",
    "store_type",
    "category",
    "brand",
    "unit_cost",
    "loyalty_tier",
    "promotion_type",
    "discount_pct",
)


def with_booked_amounts(sales_df: DataFrame) -> DataFrame:
    """Add ``gross_revenue``, ``discount_amount`` and ``net_revenue`` in integer cents.

    If the input has a ``unit_cost`` column, also add ``cost`` and ``gross_margin``.
    """
    gross = F.col("gross_revenue")
    net = F.col("net_revenue")
    sales_df = (
        sales_df.withColumn("gross_revenue", gross_cents())
        .withColumn("discount_amount", booked_discount_cents(gross))
        .withColumn("net_revenue", gross - F.col("discount_amount"))
    )
    if "unit_cost" not in sales_df.columns:
        return sales_df
    return sales_df.withColumn("cost", cost_cents()).withColumn(
        "gross_margin", net - F.col("cost")
    )


def amounts_to_cents(enriched_df: DataFrame) -> DataFrame:
    """Convert enriched sales amounts back to integer cents, matching ``with_booked_amounts``."""
    return enriched_df.withColumns({name: to_cents(name) for name in AMOUNTS})


def enrich(
    star: Star,
    sales_df: DataFrame | None = None,
    arrange: Transform = unchanged,
    join_and_arrange: Join | None = None,
) -> DataFrame:
    """Build the 23-column enriched table from ``sales_df``, which defaults to ``star.sales()``.

    No sale is dropped or duplicated: a null or unmatched join key yields null attributes. To
    repartition the result, pass that step as ``arrange``, which shuffles only a third of the bytes.
    For ``join_and_arrange``, see ``Star.describe``.
    """
    sales_df = star.sales() if sales_df is None else sales_df
    joined_df = star.describe(
        sales_df, *ATTRIBUTES, arrange=arrange, join_and_arrange=join_and_arrange
    )
    amounts = {name: from_cents(F.col(name)) for name in AMOUNTS}
    return (
        with_booked_amounts(joined_df)
        .withColumns(amounts)
        .select(*get_column_names(ENRICHED_SALES))
    )
