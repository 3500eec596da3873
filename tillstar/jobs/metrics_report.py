"""Jobs that publish the business metrics as tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.metrics import business_metrics, to_long_format
from tillstar.session import run_concurrently
from tillstar.sources.star import Source, Star, open_star
from tillstar.sources.warehouse import Warehouse

METRICS_REPORT = "sales_metrics_report"


def write_metrics(star: Star, warehouse: Warehouse) -> None:
    """Write each metric to its own table, then write a combined report in long format."""
    metrics = business_metrics(warehouse.spark, star)
    run_concurrently(
        warehouse.spark, [partial(warehouse.write, *item) for item in metrics.items()]
    )
    warehouse.write(
        METRICS_REPORT, to_long_format({name: warehouse.read(name) for name in metrics})
    )


def sales_metrics_report(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Compute the eight business metrics from the raw star schema and return the combined report.

    The report has one row per metric, group and measure. Each metric also gets its own table.
    """
    warehouse = Warehouse(spark, target)
    write_metrics(open_star(spark, source), warehouse)
    return warehouse.read(METRICS_REPORT)
