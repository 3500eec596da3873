"""End-to-end tests for the sales-to-churn pipeline, including restart behavior."""

from unittest import mock

import pytest

from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    list_data_files,
    database,
    write_source_tables,
    drop_catalog_entries,
    make_sale,
    stopped_in,
    list_table_files,
)
from tillstar.jobs import sales_to_churn
from tillstar.jobs.churn import PREDICTIONS
from tillstar.jobs.load import STAR_TABLES
from tillstar.jobs.metrics_report import METRICS_REPORT
from tillstar.jobs.sales_to_churn import run_sales_to_churn
from tillstar.plans import features
from tillstar.sources.schemas import CUSTOMER_FEATURES, ENRICHED_SALES, PRODUCTS
from tillstar.sources.warehouse import Warehouse
from tillstar.statements import load_statement


def assert_summary_correct(summary_df, source: str) -> None:
    with database(source) as connection:

        def query_counts(statement_name: str, churners_expr: str = "NULL") -> tuple:
            counts = connection.sql(
                f"SELECT count(*), {churners_expr} FROM ({load_statement(statement_name)})"
            )
            return counts.fetchall()[0]

        expected = {
            "warehouse": query_counts("enriched_sales"),
            "metrics": query_counts("sales_metrics_report"),
            "features": query_counts("customer_features", "sum(churn_label)"),
            "model": query_counts("churn_label_rank", "sum(churn_label)"),
        }
    rows = summary_df.collect()
    assert {row.stage: (row.row_count, row.churners) for row in rows} == expected
    assert [row.stage for row in rows if row.test_roc_auc is not None] == ["model"]


def test_restart_skips_completed_stages_until_source_changes(spark, tmp_path, target):
    source = write_source_tables(tmp_path / "in", generate_edge_case_tables())
    with stopped_in(
        Warehouse, "_publish", lambda table, *_: table == CUSTOMER_FEATURES
    ):
        run_sales_to_churn(spark, source, target)
    committed_files = list_data_files(f"{target}/{ENRICHED_SALES}")
    uncommitted_files = list_data_files(f"{target}/{CUSTOMER_FEATURES}")
    drop_catalog_entries(spark, target)

    assert_summary_correct(run_sales_to_churn(spark, source, target), source)
    assert list_data_files(f"{target}/{ENRICHED_SALES}") == committed_files
    assert not list_data_files(f"{target}/{CUSTOMER_FEATURES}") & uncommitted_files

    previous_files = list_data_files(target)
    assert_summary_correct(run_sales_to_churn(spark, source, target), source)
    assert list_data_files(target) == previous_files

    write_source_tables(source, {"fact_sales": [make_sale(5)]})
    assert_summary_correct(run_sales_to_churn(spark, source, target), source)
    for table in (*STAR_TABLES, METRICS_REPORT, CUSTOMER_FEATURES, PREDICTIONS):
        current_files = {
            str(file.relative_to(target))
            for file in list_table_files(spark, target, table)
        }
        assert current_files and not current_files & previous_files


def test_sales_are_scanned_for_attribute_values_only_after_restart(spark, odd, target):
    warehouse = Warehouse(spark, target)

    def run_and_get_scanned_columns() -> list[str]:
        with (
            mock.patch.object(
                features, "materialize", wraps=features.materialize
            ) as materialize_spy,
            stopped_in(
                sales_to_churn, "store_features", lambda *_, **__: True, after=True
            ),
        ):
            run_sales_to_churn(spark, odd, target)
        assert_matches_sql(warehouse.read(CUSTOMER_FEATURES), "customer_features", odd)
        return materialize_spy.call_args.args[0].columns

    assert "brand" not in run_and_get_scanned_columns()
    warehouse.write(PRODUCTS, warehouse.read(PRODUCTS).dropna().limit(1))
    assert "brand" in run_and_get_scanned_columns()


def test_model_beats_random_baseline_on_typical_sales(spark, typical):
    summary_df = run_sales_to_churn(spark, typical)
    assert_summary_correct(summary_df, typical)
    assert summary_df.filter("stage = 'model'").first().test_roc_auc == pytest.approx(
        0.85, abs=0.1
    )
