"""Tests for warehouse table overwrites, storage layouts and failure recovery."""

import logging
import re
from collections import Counter
from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    with_scan_counter,
    list_data_files,
    get_final_plan,
    drop_catalog_entries,
    create_df,
    collect_rows,
    shuffled_for_writes,
    stopped_in,
    list_table_files,
)
from tillstar.jobs.layouts import (
    CLUSTERED_SALES,
    revenue_for_date_range,
    write_sales_clustered,
)
from tillstar.jobs.load import build_sales_warehouse, generate_warehouse
from tillstar.jobs.metrics_report import sales_metrics_report
from tillstar.jobs.validation import QUARANTINE, VALID_SALES, validate_sales
from tillstar.plans.enrichment import enrich
from tillstar.plans.synthetic import StarSize, generate_star
from tillstar.session import scoped_settings
from tillstar.sources.files import Location
from tillstar.sources.star import open_star
from tillstar.sources.warehouse import TableNotReady, Warehouse

MAY_DATES = [date(2024, 5, day) for day in range(1, 5)]
SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def warehouse(spark, target) -> Warehouse:
    return Warehouse(spark, target)


def create_dated_df(spark, *rows):
    return create_df(spark, rows, "transaction_date date, amount int")


@pytest.mark.parametrize("overwrite_mode", ["static", "dynamic"])
def test_overwrite_replaces_rows_and_schema_and_drops_stale_partitions(
    spark, warehouse, overwrite_mode
):
    with scoped_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": overwrite_mode}
    ):
        warehouse.write_by_date(
            "daily", create_dated_df(spark, (MAY_DATES[0], 1), (MAY_DATES[1], 2))
        )
        replacement_df = create_df(
            spark, [(MAY_DATES[1], "x")], "transaction_date date, b string"
        )
        warehouse.write_by_date("daily", replacement_df)
    assert collect_rows(warehouse.read("daily")) == [(MAY_DATES[1], "x")]
    assert collect_rows(
        spark.sql(f"SELECT b FROM {warehouse.catalog_name('daily')}")
    ) == [("x",)]


def test_reopened_warehouse_reads_every_layout(spark, target, warehouse):
    df = create_dated_df(spark, (MAY_DATES[0], 1), (MAY_DATES[1], 2))
    warehouse.write("flat", df)
    warehouse.write_by_date("daily", df)
    warehouse.write_by_date("empty", df.limit(0))
    warehouse.write_bucketed("bucketed", df, "amount", 4)
    drop_catalog_entries(spark, target)

    reopened = Warehouse(spark, target)
    for table in ("flat", "daily", "bucketed"):
        assert_rows_equal(reopened.read(table), df)
    assert (reopened.read("empty").columns, reopened.read("empty").count()) == (
        df.columns,
        0,
    )
    assert "Exchange" not in get_final_plan(
        reopened.read("bucketed").groupBy("amount").count()
    )


def test_supports_paths_that_require_quoting(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's a warehouse"))
    warehouse.write_by_date("daily", create_dated_df(spark, (MAY_DATES[0], 1)))
    assert collect_rows(warehouse.read("daily")) == [(MAY_DATES[0], 1)]


def test_does_not_overwrite_directory_it_does_not_own(spark, target, warehouse):
    existing_file = Path(target) / "daily" / "precious.txt"
    existing_file.parent.mkdir()
    existing_file.write_text("keep")
    with pytest.raises(FileExistsError):
        warehouse.write("daily", spark.range(1))
    with pytest.raises(ValueError):
        warehouse.write("..", spark.range(1))
    assert existing_file.read_text() == "keep"


def test_load_rejects_same_source_and_target(spark, odd, target):
    build_sales_warehouse(spark, odd, target)
    for target_alias in (f"{target}/", f"catalog:{Warehouse(spark, target).database}"):
        with pytest.raises(ValueError, match="from itself"):
            build_sales_warehouse(spark, target_alias, target)
    assert_rows_equal(
        open_star(spark, target).check().sales(), open_star(spark, odd).sales()
    )


@pytest.mark.parametrize("write", [Warehouse.write, Warehouse.write_by_date])
def test_failed_write_preserves_previous_table_state(spark, warehouse, write):
    failing_df = (
        create_dated_df(spark, (MAY_DATES[1], 0))
        .repartition(2)
        .withColumn("amount", 1 / F.col("amount"))
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write(warehouse, "daily", failing_df)
    assert not warehouse.has("daily")
    with pytest.raises(TableNotReady):
        warehouse.read("daily")

    write(warehouse, "daily", create_dated_df(spark, (MAY_DATES[0], 1)))
    for _ in range(2):
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            write(warehouse, "daily", failing_df)
    assert collect_rows(warehouse.read("daily")) == [(MAY_DATES[0], 1)]


def test_truncated_manifest_falls_back_to_previous_version(spark, target, warehouse):
    warehouse.write("numbers", spark.range(1))
    warehouse.write("numbers", spark.range(2))
    manifest_paths = Path(target).glob("_tables/numbers.*.json")
    latest_path = max(manifest_paths, key=lambda path: path.stat().st_mtime_ns)
    manifest_location = Location(spark, str(latest_path))
    manifest_location.file_system.create(manifest_location.hadoop_path, True).close()
    assert collect_rows(warehouse.read("numbers")) == [(0,)]


def test_scratch_warehouse_leaves_no_persistent_catalog_entries(spark):
    databases_before = spark.catalog.listDatabases()
    df = create_dated_df(spark, (MAY_DATES[0], 1))
    scratch = Warehouse(spark)
    scratch.write_by_date("daily", df)
    scratch.write_bucketed("bucketed", df, "amount", 2)
    assert (
        collect_rows(scratch.read("daily"))
        == collect_rows(scratch.read("bucketed"))
        == collect_rows(df)
    )
    assert "Exchange" not in get_final_plan(
        scratch.read("bucketed").groupBy("amount").count()
    )
    assert spark.catalog.listDatabases() == databases_before
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_database_name_and_file_format_are_persisted(spark, target):
    Warehouse(spark, target, "remembered", "ORC")
    Warehouse(spark, target).write("numbers", spark.range(2))
    assert all(
        file.endswith(".orc") for file in spark.table("remembered.numbers").inputFiles()
    )


def test_does_not_overwrite_catalog_table_it_does_not_own(spark):
    warehouse = Warehouse(spark, "catalog:shared_with_others")
    spark.range(3).write.saveAsTable("shared_with_others.numbers")
    with pytest.raises(FileExistsError):
        warehouse.write("numbers", spark.range(1))
    assert spark.table("shared_with_others.numbers").count() == 3


def test_interrupted_load_can_be_rerun(spark, odd, target):
    with stopped_in(Warehouse, "_publish", lambda table, *_: table == "fact_sales"):
        build_sales_warehouse(spark, odd, target)
    assert_matches_sql(
        build_sales_warehouse(spark, odd, target), "warehouse_inventory", odd
    )


def test_replace_dates_updates_adds_and_drops_only_listed_partitions(
    spark, target, warehouse
):
    warehouse.write_by_date(
        "daily",
        create_dated_df(spark, (MAY_DATES[0], 1), (MAY_DATES[1], 2), (MAY_DATES[2], 3)),
    )
    files_before = list_table_files(spark, target, "daily")
    warehouse.replace_dates(
        "daily",
        create_dated_df(spark, (MAY_DATES[1], 20), (MAY_DATES[3], 40)),
        MAY_DATES[1:],
    )

    assert_rows_equal(
        warehouse.read("daily"),
        [(MAY_DATES[0], 1), (MAY_DATES[1], 20), (MAY_DATES[3], 40)],
    )
    unchanged_files = files_before & list_table_files(spark, target, "daily")
    assert {file.parent.name for file in unchanged_files} == {
        "transaction_date=2024-05-01"
    }
    assert warehouse.dates("daily") == {MAY_DATES[0], MAY_DATES[1], MAY_DATES[3]}
    assert len(list_data_files(target)) == 5


@pytest.mark.parametrize("is_scratch", [False, True])
def test_partitions_can_be_repeatedly_overwritten_from_same_table(
    spark, target, is_scratch
):
    warehouse = Warehouse(spark, None if is_scratch else target)
    warehouse.write_by_date(
        "daily", create_dated_df(spark, (MAY_DATES[0], 1), (MAY_DATES[1], 2))
    )
    for day_offset in (1, -1, 0, 0):
        recent_df = warehouse.read("daily").filter(
            F.col("transaction_date") > MAY_DATES[0]
        )
        shifted_df = recent_df.selectExpr(
            f"transaction_date + {day_offset}", "amount * 2"
        ).toDF(*recent_df.columns)
        warehouse.replace_dates("daily", shifted_df, MAY_DATES[1:])
    assert_rows_equal(warehouse.read("daily"), [(MAY_DATES[0], 1), (MAY_DATES[1], 32)])


def test_interrupted_update_leaves_partitions_unchanged(spark, target, warehouse):
    df = create_dated_df(spark, (MAY_DATES[0], 1), (MAY_DATES[1], 2))
    warehouse.write_by_date("daily", df)
    with stopped_in(Warehouse, "_publish", lambda *_: True):
        warehouse.replace_dates(
            "daily",
            create_dated_df(spark, (MAY_DATES[0], 5), (MAY_DATES[2], 2)),
            MAY_DATES[:3],
        )
    drop_catalog_entries(spark, target)
    assert_rows_equal(Warehouse(spark, target).read("daily"), df)


def test_writes_one_file_per_partition_unless_oversized(spark, target, warehouse):
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "date_add(DATE '2024-05-01', if(id % 1000 = 0, int(id % 7), 0)) AS transaction_date",
        "id",
    )
    warehouse.write_by_date("small", df)
    assert len(list_data_files(f"{target}/small")) == 7
    with scoped_settings(spark, SMALL_PARTITION_CONF):
        warehouse.write_by_date("large", df)
    files_per_partition = Counter(
        file.split("/")[-2] for file in list_data_files(f"{target}/large")
    )
    assert files_per_partition["transaction_date=2024-05-01"] > 4


def test_clustered_files_cover_ascending_ranges_and_split_hot_customer(
    spark, odd, target
):
    with scoped_settings(spark, SMALL_PARTITION_CONF):
        write_sales_clustered(spark, odd, target)
    table_dir = Path(target) / CLUSTERED_SALES
    ids_per_file = [
        pq.read_table(table_dir / file)["customer_id"].drop_null()
        for file in list_data_files(table_dir)
    ]
    ids_per_file = [ids.to_pylist() for ids in ids_per_file if len(ids)]
    ids_per_file.sort(key=lambda ids: (ids[0], ids[-1]))
    assert len(ids_per_file) > 3 and all(ids == sorted(ids) for ids in ids_per_file)
    assert all(
        prev_ids[-1] <= next_ids[0] for prev_ids, next_ids in pairwise(ids_per_file)
    )
    assert sum(-3 in ids for ids in ids_per_file) > 1


def test_date_range_query_prunes_partitions_and_columns(spark, odd, target):
    plan = get_final_plan(revenue_for_date_range(spark, odd, target))
    assert "InMemoryFileIndex(2 paths)" in plan
    read_schema = re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    assert (
        read_schema
        == "region:string,category:string,net_revenue:double,gross_margin:double"
    )
    assert (
        revenue_for_date_range(spark, odd, target, MAY_DATES[2], MAY_DATES[3]).count()
        == 0
    )


def test_every_sale_is_either_valid_or_quarantined_unchanged(
    spark, odd, target, warehouse
):
    validate_sales(spark, odd, target)
    combined_df = warehouse.read(VALID_SALES).unionByName(
        warehouse.read(QUARANTINE).drop("status")
    )
    assert_rows_equal(combined_df, open_star(spark, odd).sales())


def test_validation_scans_sales_once_and_logs_status_counts(spark, odd, caplog):
    star = open_star(spark, odd)
    sales_df, get_scan_count = with_scan_counter(star.sales())
    with caplog.at_level(logging.INFO, "tillstar"):
        status_df = validate_sales(spark, star.with_table("fact_sales", sales_df))
    for status, count in Counter(row.status for row in status_df.collect()).items():
        assert re.search(rf"^  {status} +{count}$", caplog.messages[-1], re.MULTILINE)
    assert get_scan_count() == 1


def test_stored_metrics_preserve_row_order(spark, odd, target):
    metrics = {row.metric for row in sales_metrics_report(spark, odd, target).collect()}
    assert len(metrics) == 8
    for name in metrics:
        assert_matches_sql(Warehouse(spark, target).read(name), name, odd, ordered=True)


def test_incremental_updates_preserve_rows_without_accumulating_small_files(
    spark, target, warehouse
):
    warehouse.write_by_date("daily", create_dated_df(spark, (MAY_DATES[0], 0)))
    for amount in range(1, 6):
        new_rows_df = create_dated_df(spark, (MAY_DATES[0], amount))
        warehouse.replace_dates(
            "daily", new_rows_df, MAY_DATES[:1], kept=warehouse.read("daily")
        )
    assert_rows_equal(
        warehouse.read("daily"), [(MAY_DATES[0], amount) for amount in range(6)]
    )
    assert len(list_table_files(spark, target, "daily")) == 1


def test_validation_writes_both_tables_without_sorting_sales(spark, odd, monkeypatch):
    plans, original_save = [], Warehouse._save

    def capture_plan_and_save(self, writer, manifest):
        df = writer._df.select("transaction_id", "part")
        df.limit(0).write.partitionBy("part").saveAsTable("parted")
        plans.append(
            spark.sql("EXPLAIN INSERT INTO parted TABLE {rows}", rows=df).first().plan
        )
        spark.sql("DROP TABLE parted")
        original_save(self, writer, manifest)

    monkeypatch.setattr(Warehouse, "_save", capture_plan_and_save)
    assert_matches_sql(validate_sales(spark, odd), "sale_statuses", odd)
    (plan,) = plans
    assert "WriteFiles" in plan and "Sort [part" not in plan


def test_sales_are_shuffled_once_when_customers_are_not_broadcast(
    spark, target, warehouse
):
    low_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "4k"}
    with scoped_settings(spark, low_broadcast_conf), shuffled_for_writes(
        "unit_price"
    ) as shuffled_row_counts:
        generate_warehouse(spark, 4000, 500, target, stores=5, products=5, promotions=5)
    star = generate_star(spark, StarSize(4000, 500, 5, 5, 5))
    assert sum(shuffled_row_counts.values()) == star.sales().count()
    assert_rows_equal(warehouse.read("fact_sales_enriched"), enrich(star))


@pytest.mark.parametrize("chosen", [None, "gzip"])
def test_compression_defaults_to_zstd_unless_codec_is_configured(spark, target, chosen):
    with scoped_settings(
        spark, {"spark.sql.parquet.compression.codec": chosen} if chosen else {}
    ):
        Warehouse(spark, target).write("numbers", spark.range(9, numPartitions=1))
    (file,) = list_table_files(spark, target, "numbers")
    assert pq.read_metadata(file).row_group(0).column(0).compression.lower() == (
        chosen or "zstd"
    )


@pytest.mark.parametrize("threshold", ["4k", "10m"])
def test_fact_tables_are_sorted_by_product_with_selective_dictionary_encoding(
    spark, target, threshold
):
    star = generate_star(spark, StarSize(4000, 500, 5, 5, 5))
    single_day_df = star.sales().withColumn("transaction_date", F.lit(MAY_DATES[0]))
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        build_sales_warehouse(
            spark, star.with_table("fact_sales", single_day_df), target
        )
    for table in ("fact_sales", "fact_sales_enriched"):
        (file,) = map(pq.ParquetFile, list_table_files(spark, target, table))
        product_ids = file.read()["product_id"].to_pylist()
        assert len(set(product_ids)) == 5 and product_ids == sorted(product_ids)
        column_chunks = file.metadata.row_group(0).to_dict()["columns"]
        dict_encoded_columns = {
            chunk["path_in_schema"]
            for chunk in column_chunks
            if chunk["has_dictionary_page"]
        }
        assert "store_id" in dict_encoded_columns and not dict_encoded_columns & {
            "customer_id",
            "net_revenue",
        }
