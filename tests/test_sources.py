"""Tests for schema validation, star schema sources and scratch storage."""

import os
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    write_source_tables,
    collect_rows,
    make_sale,
)
from tillstar.jobs.load import build_sales_warehouse
from tillstar.jobs.sales_to_churn import run_sales_to_churn
from tillstar.jobs.validation import validate_sales
from tillstar.plans.metrics import revenue_by_region
from tillstar.sources.files import Location
from tillstar.sources.schemas import SchemaError, get_column_names
from tillstar.sources.scratch import materialize, shared_folder, temporary_copy
from tillstar.sources.star import Star, open_star
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.sales import stream_enrich_sales


def delivery_with_sales(source_dir: Path, sales: pa.Table) -> str:
    (source_dir / "fact_sales.parquet").mkdir(parents=True)
    pq.write_table(sales, source_dir / "fact_sales.parquet" / "sales.parquet")
    return write_source_tables(source_dir, {})


def stand_in_session(master: str, conf: dict):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


@pytest.mark.parametrize(
    "job",
    [build_sales_warehouse, validate_sales, run_sales_to_churn, stream_enrich_sales],
)
def test_invalid_schema_fails_job_before_writing(spark, tmp_path, target, job):
    sales = create_arrow_table("fact_sales", [make_sale(1)]).drop_columns(
        ["quantity", "store_id"]
    )
    source = delivery_with_sales(
        tmp_path / "in", sales.append_column("quantity", pa.array(["1"]))
    )
    with pytest.raises(
        SchemaError, match="store_id is missing; quantity is string, not int"
    ):
        job(spark, source, target)
    assert not list(Path(target).glob("**/*.parquet"))


@pytest.mark.parametrize("files", [2, 12])
@pytest.mark.parametrize("fault", ["is missing", "is float"])
def test_schema_mismatch_in_one_file_fails_every_load_job(
    spark, tmp_path, target, fault, files
):
    source = write_source_tables(tmp_path / "in", {"fact_sales": [make_sale(1)]})
    write_source_tables(
        source, {"fact_sales": [make_sale(sale_id) for sale_id in range(2, 30)]}, files
    )
    invalid_table = create_arrow_table("fact_sales", [make_sale(30)]).drop_columns(
        "unit_price"
    )
    if fault == "is float":
        invalid_table = invalid_table.append_column(
            "unit_price", pa.array([10.05], pa.float32())
        )
    pq.write_table(invalid_table, f"{source}/fact_sales.parquet/last one.parquet")
    for job in (
        build_sales_warehouse,
        validate_sales,
        run_sales_to_churn,
        stream_enrich_sales,
    ):
        with pytest.raises(SchemaError, match=f"unit_price {fault}.*last"):
            job(spark, source, target)
    assert not list(Path(target).glob("**/*.parquet"))


def test_reads_hive_partitioned_source(spark, tmp_path):
    sales = [make_sale(day, f"2024-03-{day}") for day in range(10, 22)]
    table_dir = tmp_path / "fact_sales.parquet"
    pq.write_to_dataset(
        create_arrow_table("fact_sales", sales), table_dir, ["transaction_date"]
    )
    sales_df = open_star(spark, str(tmp_path)).sales()
    assert_rows_equal(sales_df, [tuple(row.values()) for row in sales])


def test_fingerprint_detects_same_size_rewrite_of_nested_file(spark, tmp_path):
    file = tmp_path / "day=1" / "sales.parquet"
    file.parent.mkdir()
    file.write_text("one")
    os.utime(file, (0, 1000))
    original_fingerprint = Location(spark, str(tmp_path)).fingerprint()
    assert Location(spark, str(tmp_path)).fingerprint() == original_fingerprint
    file.write_text("two")
    assert Location(spark, str(tmp_path)).fingerprint() != original_fingerprint


def test_ignores_extra_columns_and_preserves_utc_timestamps(spark, tmp_path):
    sales = create_arrow_table("fact_sales", [make_sale(1)])
    utc_timestamps = sales["transaction_ts"].cast(pa.timestamp("us", "UTC"))
    sales = sales.drop_columns("transaction_ts").append_column(
        "transaction_ts", utc_timestamps
    )
    source = delivery_with_sales(tmp_path, sales.append_column("till", pa.array([4])))
    sales_df = open_star(spark, source).sales()
    assert sales_df.columns == get_column_names("fact_sales")
    assert collect_rows(sales_df) == [tuple(make_sale(1).values())]


def test_rejects_unknown_dimension_attribute(spark, tiny):
    with pytest.raises(ValueError, match="colour"):
        open_star(spark, tiny).sales("region", "colour")


def test_reports_match_across_file_warehouse_and_catalog_sources(spark, odd, target):
    build_sales_warehouse(spark, odd, target)
    catalog_source = f"catalog:{Warehouse(spark, target).database}"
    expected = collect_rows(revenue_by_region(spark, odd))
    assert collect_rows(revenue_by_region(spark, target)) == expected
    assert collect_rows(revenue_by_region(spark, catalog_source)) == expected


def test_catalog_tables_support_int32_keys(spark, tiny):
    session = spark.newSession()
    source_star = open_star(session, tiny)
    for name in ("dim_store", "dim_promotion"):
        source_star.table(name).createTempView(name)
    sales_df = source_star.sales()
    sales_df.withColumn("store_id", sales_df.store_id.cast("int")).createTempView(
        "fact_sales"
    )
    result = revenue_by_region(session, Star.in_catalog(session))
    assert collect_rows(result) == collect_rows(revenue_by_region(spark, tiny))


def test_materialize_writes_to_shared_directory(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    assert_rows_equal(materialized_df, spark.range(5))
    shared_dir = urlparse(shared_folder(spark).path).path
    assert all(
        urlparse(file).path.startswith(shared_dir)
        for file in materialized_df.inputFiles()
    )


def test_temporary_copy_is_deleted_on_exit(spark):
    with temporary_copy(spark, spark.range(5), "numbers") as temp_df:
        file = Path(urlparse(temp_df.inputFiles()[0]).path)
        assert file.exists()
    assert not file.parent.parent.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    configured_session = stand_in_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_folder(configured_session).path == "hdfs:///shared"
    assert shared_folder(stand_in_session("local[2]", {})).path.startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(stand_in_session("yarn", {}))
