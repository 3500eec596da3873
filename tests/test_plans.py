"""Tests for the physical plan properties that the library relies on at scale."""

import re
from unittest import mock

import pytest

from tests.support import with_scan_counter, get_final_plan
from tillstar.plans import features, metrics, stores, training_data
from tillstar.plans.enrichment import enrich
from tillstar.session import scoped_settings
from tillstar.sources.star import open_star


def get_sales_scan_columns(plan: str) -> list[set[str]]:
    """Return the columns read by each fact_sales scan in the plan."""
    scans = re.findall(r"FileScan parquet \[(.*?)\].*fact_sales", plan)
    return [{column.split("#")[0] for column in scan.split(",")} for scan in scans]


def test_metric_scans_four_columns_once_and_shuffles_only_partial_aggregates(
    spark, tiny
):
    plan = get_final_plan(metrics.revenue_by_region(spark, tiny))
    assert get_sales_scan_columns(plan) == [
        {"store_id", "promotion_id", "quantity", "unit_price"}
    ]
    pre_shuffle_plan = plan.split("Exchange hashpartitioning")[-1]
    assert (
        "partial_sum" in pre_shuffle_plan
        and pre_shuffle_plan.count("BroadcastHashJoin") == 2
    )


def test_shared_subtotals_use_two_grouping_sets(spark, tiny):
    with mock.patch.object(
        metrics, "materialize", wraps=metrics.materialize
    ) as materialize_spy:
        metrics.business_metrics(spark, open_star(spark, tiny))
    (projections,) = re.findall(
        r"Expand \[\[(.*)\]\]", get_final_plan(materialize_spy.call_args.args[0])
    )
    assert len(projections.split("], [")) == 2


@pytest.mark.parametrize(
    "report",
    [
        metrics.revenue_by_loyalty_tier,
        features.static_features,
        features.features_with_customers,
    ],
)
def test_sales_are_aggregated_before_joining_large_customer_table(
    spark, typical, report
):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"}):
        plan = get_final_plan(report(spark, typical))
    assert plan.count("Exchange hashpartitioning(customer_id") == 2
    assert "partial_" in plan.split("SortMergeJoin")[1]


def test_enrichment_shuffles_sales_only_for_customer_join(spark, tiny):
    star = open_star(spark, tiny)
    assert "Exchange hashpartitioning" not in get_final_plan(enrich(star))
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        plan = get_final_plan(star.sales("loyalty_tier", "discount_pct"))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(customer_id#\w+, _salt", plan)) == 2
    )
    assert plan.count("BroadcastHashJoin") == 1


def test_salted_shares_scan_sales_only_for_totals_and_join(spark, tiny):
    star = open_star(spark, tiny)
    sales_df, get_scan_count = with_scan_counter(star.sales())
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        plan = get_final_plan(
            stores.sale_shares_skew_join(spark, star.with_table("fact_sales", sales_df))
        )
    assert "_salt" in plan and get_scan_count() == 3


def test_all_features_share_one_hash_aggregation(spark, tiny):
    plan = get_final_plan(features.features_from_star(open_star(spark, tiny)))
    assert (
        len(get_sales_scan_columns(plan))
        == plan.count("Exchange hashpartitioning")
        == 1
    )
    assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan


@pytest.mark.parametrize(
    "report", [stores.store_running_revenue, training_data.churn_label_rank]
)
def test_row_numbering_is_partitioned_by_range(spark, tiny, report):
    main_branch = get_final_plan(report(spark, tiny)).split("FileScan")[0]
    assert re.search(r"Exchange hashpartitioning\(.*_range", main_branch)
    assert "SinglePartition" not in main_branch
