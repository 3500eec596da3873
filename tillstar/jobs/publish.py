"""Jobs that publish the star schema, enriched sales and features to a catalog database."""

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.jobs.load import STAR_TABLES, write_star
from tillstar.operators.frames import union_with_label
from tillstar.plans.features import features_from_enriched
from tillstar.sources.schemas import CUSTOMER_FEATURES, ENRICHED_SALES
from tillstar.sources.scratch import materialize, scratch_folder
from tillstar.sources.star import Source, open_star
from tillstar.sources.warehouse import CATALOG_PREFIX, Warehouse


def publish_warehouse(
    spark: SparkSession,
    source: Source,
    database: str,
    file_format: str = "parquet",
    folder: str | None = None,
) -> DataFrame:
    """Publish seven tables to a database and return a manifest read back from the catalog.

    Enriched sales and features are copied from the source, or built if missing. Files are written
    to the database location unless ``folder`` is set. Each table keeps its previous data until the
    new write completes, and other tables in the database are not modified.
    """
    star = open_star(spark, source).check()
    derived_names = filter(star.has, (ENRICHED_SALES, CUSTOMER_FEATURES))
    derived_tables = {name: star.table(name) for name in derived_names}
    warehouse = Warehouse(
        spark, folder or f"{CATALOG_PREFIX}{database}", database, file_format
    )
    write_star(star, warehouse, derived_tables.get(ENRICHED_SALES))
    if CUSTOMER_FEATURES not in derived_tables:
        derived_tables[CUSTOMER_FEATURES] = features_from_enriched(
            warehouse.read(ENRICHED_SALES)
        )
    warehouse.write(CUSTOMER_FEATURES, derived_tables[CUSTOMER_FEATURES])

    names = {
        table: warehouse.catalog_name(table)
        for table in (*STAR_TABLES, CUSTOMER_FEATURES)
    }
    return union_with_label(
        "table_name",
        {table: _build_manifest(spark, name) for table, name in names.items()},
    )


def rehearse_publishing(
    spark: SparkSession, source: Source, file_format: str = "orc"
) -> DataFrame:
    """Publish to a temporary database to test a file format, and return the manifest."""
    database = f"rehearsal_{uuid.uuid4().hex}"
    folder = scratch_folder(spark, "rehearsal")
    try:
        manifest = publish_warehouse(spark, source, database, file_format, folder.path)
        return materialize(manifest, "manifest")
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


def _build_manifest(spark: SparkSession, name: str) -> DataFrame:
    """Profile a catalog table in a single scan, returning one row per column."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    provider = next(row.data_type for row in details if row.col_name == "Provider")

    def profile_column(column: str, data_type: str, is_partition: bool) -> Column:
        value = F.col(column)
        # Spark sorts NaN above infinity, so this comparison matches both.
        is_missing = value.isNull() | (
            F.abs(value) >= math.inf if data_type == "double" else False
        )
        return F.struct(
            F.lit(column).alias("column_name"),
            F.lit(provider.lower()).alias("file_format"),
            F.lit(is_partition).alias("is_partition"),
            F.count("*").alias("row_count"),
            F.count_if(is_missing).alias("missing_rows"),
        )

    columns = spark.catalog.listColumns(name)
    profiles = [
        profile_column(column.name, column.dataType, column.isPartition)
        for column in columns
    ]
    return (
        spark.table(name).agg(F.array(*profiles).alias("rows")).select(F.inline("rows"))
    )
