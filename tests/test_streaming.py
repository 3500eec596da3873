"""Tests that streaming results match batch results across micro-batch sizes and restarts."""

import threading
import time
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    write_source_tables,
    drop_catalog_entries,
    collect_rows,
    make_sale,
    stopped_in,
    version,
)
from tillstar.session import scoped_settings
from tillstar.sources.delivery import DeliveryReader
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming import customers, dashboards, runner, sales
from tillstar.streaming.runner import Pace

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def write_source_in_two_batches(source_dir: Path, table: str):
    """Write all but half of ``table``; return the source path and a callback to write the rest."""
    tables = generate_edge_case_tables()
    rows = tables[table]
    source = write_source_tables(source_dir, tables | {table: rows[::2]})
    return source, lambda: write_source_tables(source_dir, {table: rows[1::2]}, files=2)


@pytest.mark.parametrize(
    ("stream", "name", "table"),
    [
        (dashboards.stream_daily_revenue, "daily_sales_and_revenue", "fact_sales"),
        (dashboards.stream_top_stores, "store_leaderboard", "fact_sales"),
        (dashboards.stream_daily_skew, "daily_store_skew", "fact_sales"),
        (customers.stream_customer_features, "customer_features", "fact_sales"),
        (customers.stream_churn_alerts, "long_absences", "fact_sales"),
        (sales.stream_enrich_sales, "enriched_sales", "fact_sales"),
        (sales.stream_merge_sales, "merged_sales", "fact_sales_feed"),
    ],
)
def test_replaying_uncommitted_batch_is_idempotent(
    spark, tmp_path, target, stream, name, table
):
    original_conf = spark.conf.getAll
    source, write_second_batch = write_source_in_two_batches(tmp_path / "in", table)
    stream(spark, source, target)
    write_second_batch()
    with stopped_in(Warehouse, "_publish", lambda *_: True, after=True):
        stream(spark, source, target, ONE_FILE_PER_BATCH)
    drop_catalog_entries(spark, target)
    assert_matches_sql(stream(spark, source, target, ONE_FILE_PER_BATCH), name, source)
    assert spark.conf.getAll == original_conf


def test_enrichment_appends_exactly_once_after_failed_batch(spark, tmp_path, target):
    source, write_second_batch = write_source_in_two_batches(
        tmp_path / "in", "fact_sales"
    )
    sales.stream_enrich_sales(spark, source, target)
    initial_files = set(Path(source).glob("fact_sales.parquet/*"))
    write_second_batch()
    late_file = max(set(Path(source).glob("fact_sales.parquet/*")) - initial_files)
    late_file = late_file.rename(late_file.with_name("late.parquet"))
    original_bytes = late_file.read_bytes()

    # Corrupt the file so that the micro-batch fails mid-write.
    late_file.write_bytes(bytes(len(original_bytes)))
    with mock.patch.object(DeliveryReader, "_check_file"), pytest.raises(
        Exception, match="late.parquet"
    ):
        sales.stream_enrich_sales(spark, source, target)
    late_file.write_bytes(original_bytes)
    enriched_df = sales.stream_enrich_sales(spark, source, target)
    assert_matches_sql(enriched_df, "enriched_sales", source)


def test_state_store_partitions_match_shuffle_partitions(spark, odd, target):
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        dashboards.stream_daily_skew(spark, odd, target)
    assert len(list(Path(target).glob("_checkpoints/*/state/0/[0-9]*"))) == 11


def test_backlog_is_processed_with_default_batch_size(spark, odd, target, monkeypatch):
    monkeypatch.setattr("tillstar.sources.delivery._BATCH_BYTES_PER_TASK", 1)
    revenue_df = dashboards.stream_daily_revenue(spark, odd, target)
    assert_matches_sql(revenue_df, "daily_sales_and_revenue", odd)
    assert len(list(Path(target).glob("_checkpoints/*/commits/[0-9]"))) == 3


@pytest.mark.parametrize(
    "stream", [customers.stream_customer_features, customers.stream_churn_alerts]
)
def test_single_sale_batch_emits_one_row(spark, tmp_path, target, monkeypatch, stream):
    source = write_source_tables(tmp_path / "in", generate_edge_case_tables())
    emitted_counts = []
    original_copy = runner.temporary_copy
    stream(spark, source, target)

    def count_and_copy(session, df, purpose):
        emitted_counts.append(len(df.collect()))
        return original_copy(session, df, purpose)

    monkeypatch.setattr(runner, "temporary_copy", count_and_copy)
    stream(spark, write_source_tables(source, {"fact_sales": [make_sale(5)]}), target)
    assert emitted_counts == [1]


@pytest.mark.parametrize("prices", [None, ["10.0"]], ids=["missing", "mistyped"])
def test_schema_mismatch_fails_running_stream(spark, tmp_path, prices):
    source = write_source_tables(
        tmp_path / "in", {"fact_sales": [make_sale(1, unit_price=None)]}
    )
    writer = DeliveryReader(spark, source).stream("fact_sales").writeStream
    query = writer.start(format="noop", checkpointLocation=str(tmp_path / "checkpoint"))
    try:
        query.processAllAvailable()
        invalid_table = create_arrow_table("fact_sales", [make_sale(2)]).drop_columns(
            "unit_price"
        )
        invalid_table = (
            invalid_table.append_column("unit_price", pa.array(prices))
            if prices
            else invalid_table
        )
        pq.write_table(invalid_table, tmp_path / "late.parquet")
        (tmp_path / "late.parquet").rename(f"{source}/fact_sales.parquet/late.parquet")
        with pytest.raises(Exception, match="late.parquet"):
            query.awaitTermination(120)
    finally:
        query.stop()


def test_late_arriving_sales_shorten_split_and_retract_alerts(spark, tmp_path, target):
    def ingest_and_collect_alerts(*rows: dict) -> list[tuple]:
        source = write_source_tables(tmp_path / "in", {"fact_sales": rows})
        alerts_df = customers.stream_churn_alerts(spark, source, target)
        return sorted(
            (str(start), str(end), gap) for _, start, end, gap in alerts_df.collect()
        )

    guest_sale = make_sale(2, "2024-06-01", customer_id=None)
    assert ingest_and_collect_alerts(make_sale(1, "2024-01-01"), guest_sale) == [
        ("2024-01-01", "None", 152)
    ]
    assert ingest_and_collect_alerts(make_sale(3, "2024-03-02")) == [
        ("2024-01-01", "2024-03-02", 61),
        ("2024-03-02", "None", 91),
    ]
    assert (
        ingest_and_collect_alerts(
            make_sale(4, "2024-01-02"), make_sale(5, "2024-04-02")
        )
        == []
    )


def test_merge_ignores_stale_version_in_later_run(spark, tmp_path, target):
    latest_sale = make_sale(1, "2024-03-05", quantity=9)
    source = write_source_tables(
        tmp_path / "in",
        {"fact_sales": [make_sale(1)], "fact_sales_feed": [version(2, 8, latest_sale)]},
    )
    sales.stream_merge_sales(spark, source, target)
    write_source_tables(
        source, {"fact_sales_feed": [version(3, 7, make_sale(1, quantity=2))]}
    )
    assert collect_rows(sales.stream_merge_sales(spark, source, target)) == [
        tuple(latest_sale.values())
    ]


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path, target):
    source = write_source_tables(tmp_path / "in", {"fact_sales": [make_sale(1)]})
    stream_args = (spark, source, target, Pace(interval="1 second"))
    stream_thread = threading.Thread(
        target=dashboards.stream_daily_revenue, args=stream_args
    )
    stream_thread.start()
    while stream_thread.is_alive() and not spark.streams.active:
        time.sleep(0.1)
    (query,) = spark.streams.active
    try:
        query.processAllAvailable()
        write_source_tables(source, {"fact_sales": [make_sale(2)]})
        query.processAllAvailable()
    finally:
        query.stop()
        stream_thread.join()
    revenue_df = Warehouse(spark, target).read(dashboards.LIVE_DAILY_REVENUE)
    assert_rows_equal(revenue_df, [(date(2024, 3, 1), 2, 20.0)])
