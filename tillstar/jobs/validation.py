"""Validate sales and route invalid records to a quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.skew import key_counts
from tillstar.plans.quality import VALID, with_status
from tillstar.reporting import report
from tillstar.sources.schemas import SALES, get_column_names
from tillstar.sources.star import Source, open_star
from tillstar.sources.warehouse import Warehouse

VALID_SALES = "fact_sales_valid"
QUARANTINE = "fact_sales_quarantine"


def validate_sales(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write valid sales, quarantine the rest with a failure reason, and return each sale's status.

    Every sale is written unchanged to one of the two tables in a single pass. The result is read
    back from those tables.
    """
    sales = with_status(open_star(spark, source).check())
    warehouse = Warehouse(spark, target)
    target_table = F.when(F.col("status") == VALID, VALID_SALES).otherwise(QUARANTINE)
    columns_by_table = {
        VALID_SALES: get_column_names(SALES),
        QUARANTINE: [*get_column_names(SALES), "status"],
    }
    warehouse.write_parts(sales, target_table, columns_by_table)
    valid_sales = warehouse.read(VALID_SALES).select(
        "transaction_id", F.lit(VALID).alias("status")
    )
    statuses = valid_sales.unionByName(
        warehouse.read(QUARANTINE).select("transaction_id", "status")
    )
    report("Sales per status", key_counts(statuses, "status").orderBy("status"))
    return statuses
