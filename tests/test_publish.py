"""Tests for publishing the warehouse to a named database in a given file format."""

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    database,
    shuffled_for_writes,
)
from tillstar.jobs.feature_table import build_customer_features
from tillstar.jobs.load import build_sales_warehouse
from tillstar.jobs.publish import publish_warehouse
from tillstar.sources.schemas import (
    CUSTOMER_FEATURES,
    ENRICHED_SALES,
    SALE_DATE,
    get_column_names,
)
from tillstar.sources.star import open_star
from tillstar.sources.warehouse import Warehouse
from tillstar.statements import load_statement

DERIVED_TABLES = {
    ENRICHED_SALES: "enriched_sales",
    CUSTOMER_FEATURES: "customer_features",
}
RAW_TABLES = ("fact_sales", "dim_store", "dim_product", "dim_customer", "dim_promotion")


def expected_manifest(source: str, file_format: str) -> list[tuple]:
    rows = []
    with database(source) as connection:
        for table in (*RAW_TABLES, *DERIVED_TABLES):
            sql = (
                load_statement(DERIVED_TABLES[table])
                if table in DERIVED_TABLES
                else f"FROM {table}"
            )
            relation = connection.sql(sql)
            for column, values in zip(relation.columns, zip(*relation.fetchall())):
                missing_count = sum(
                    repr(value) in ("None", "nan", "inf", "-inf") for value in values
                )
                rows.append(
                    (
                        table,
                        column,
                        file_format,
                        column == SALE_DATE,
                        len(values),
                        missing_count,
                    )
                )
    return rows


def test_republishing_in_another_format_preserves_unrelated_tables(spark, odd):
    spark.sql("CREATE DATABASE published")
    spark.range(3).write.saveAsTable("published.other")
    for file_format in ("parquet", "orc"):
        manifest_df = publish_warehouse(spark, odd, "published", file_format)
        assert_rows_equal(manifest_df, expected_manifest(odd, file_format))
    for table, statement_name in DERIVED_TABLES.items():
        assert_matches_sql(
            spark.table(f"published.{table}")[get_column_names(table)],
            statement_name,
            odd,
        )
    assert spark.table("published.other").count() == 3


def test_existing_derived_tables_are_published_without_recomputing(spark, odd, target):
    build_sales_warehouse(spark, odd, target)
    build_customer_features(spark, odd, target)
    warehouse = Warehouse(spark, target)
    for table in DERIVED_TABLES:
        warehouse.write(table, warehouse.read(table).limit(2))
    publish_warehouse(spark, target, "republished")
    assert [
        spark.table(f"republished.{table}").count() for table in DERIVED_TABLES
    ] == [2, 2]


def test_sales_are_published_unchanged_without_extra_shuffle(spark, odd):
    with shuffled_for_writes("transaction_id") as shuffled_row_counts:
        publish_warehouse(spark, odd, "gathered_once", "orc")
    sales_df = open_star(spark, odd).sales()
    assert (shuffled_row_counts["fact_sales"], shuffled_row_counts[ENRICHED_SALES]) == (
        0,
        sales_df.count(),
    )
    assert_rows_equal(spark.table("gathered_once.fact_sales"), sales_df)


def test_duplicate_dimension_keys_do_not_duplicate_published_sales(spark, odd):
    star = open_star(spark, odd)
    stores_df = star.table("dim_store")
    publish_warehouse(
        spark,
        star.with_table("dim_store", stores_df.union(stores_df)),
        "doubled_stores",
    )
    assert_rows_equal(spark.table("doubled_stores.fact_sales"), star.sales())
