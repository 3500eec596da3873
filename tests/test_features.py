"""Tests for customer features: hand-computed cases and inputs beyond compact aggregation state."""

import logging

import pytest

from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    with_scan_counter,
    write_source_tables,
    get_final_plan,
    collect_rows,
    make_sale,
    create_star,
)
from tillstar.jobs.feature_table import CHURN_PER_TIER, build_customer_features
from tillstar.plans import features, training_data
from tillstar.plans.enrichment import enrich
from tillstar.session import scoped_settings
from tillstar.sources.schemas import ENRICHED_SALES, SALES
from tillstar.sources.star import Star, open_star
from tillstar.sources.warehouse import Warehouse


def test_churn_requires_over_sixty_days_inactive_as_of_latest_overall_sale(spark):
    sales = [
        make_sale(1, "2024-01-02", customer_id=1),
        make_sale(2, "2024-01-01", customer_id=2),
        make_sale(3, "2024-03-02", customer_id=None),
    ]
    actual = features.recency_features(spark, create_star(spark, fact_sales=sales))
    labels = actual.select("customer_id", features.RECENCY, "churn_label")
    assert_rows_equal(labels, [(1, 60, 0), (2, 61, 1)])


def test_promotion_type_is_required_for_promoted_count_but_not_discount(spark):
    star = create_star(
        spark,
        fact_sales=[
            make_sale(n, promotion_id=key) for n, key in enumerate([1, 2, 404, None])
        ],
        dim_promotion=[
            {"promotion_id": 1, "promotion_type": "coupon", "discount_pct": 0.0},
            {"promotion_id": 2, "promotion_type": None, "discount_pct": 0.125},
        ],
    )
    assert collect_rows(features.promotion_features(spark, star)) == [
        (1, 4, 1, 0.25, 0.0313)
    ]


def test_primary_region_uses_earliest_sale_with_non_null_region(spark):
    star = create_star(
        spark,
        fact_sales=[
            make_sale(9, "2024-01-01", store_id=404),
            make_sale(8, "2024-01-02", store_id=1),
            make_sale(7, "2024-01-02", store_id=2),
            make_sale(1, "2024-01-03", store_id=1),
        ],
        dim_store=[
            {"store_id": 1, "region": "East"},
            {"store_id": 2, "region": "West"},
        ],
    )
    assert collect_rows(features.static_features(spark, star)) == [(1, None, "West")]


def test_features_from_raw_star_match_sql(spark, odd):
    actual = features.features_from_star(open_star(spark, odd))
    assert_matches_sql(actual, "customer_features", odd)


def test_features_match_sql_with_high_store_cardinality_and_extreme_ids(
    spark, tmp_path
):
    tables = generate_edge_case_tables()
    tables["fact_sales"] += [
        make_sale(n, store_id=1000 + n, customer_id=n % 3) for n in range(5000)
    ]
    tables["fact_sales"] += [make_sale(-(2**63)), make_sale(2**63 - 1)]
    source = write_source_tables(tmp_path, tables)

    features_df = features.features_from_star(open_star(spark, source))
    with scoped_settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        plan = get_final_plan(features_df)
    assert (
        "bit_or" in plan
        and "ObjectHashAggregate" not in plan
        and "SortAggregate" not in plan
    )
    assert_matches_sql(features_df, "customer_features", source)
    assert_matches_sql(
        build_customer_features(spark, source), "customer_features", source
    )


@pytest.mark.parametrize(
    ("report", "passes"),
    [
        (training_data.model_input, 2),
        (features.static_features, 1),
        (features.diversity_features, 1),
    ],
)
def test_total_sales_scans_per_report(spark, odd, report, passes):
    star = open_star(spark, odd)
    sales_df, get_scan_count = with_scan_counter(star.sales())
    report(spark, star.with_table(SALES, sales_df)).collect()
    assert get_scan_count() == passes


def test_feature_table_builds_from_enriched_sales_alone_in_two_scans(spark, odd):
    enriched_df, get_scan_count = with_scan_counter(enrich(open_star(spark, odd)))
    tables = {ENRICHED_SALES: enriched_df}
    features_df = build_customer_features(
        spark, Star(tables.__getitem__, tables.__contains__)
    )
    assert_matches_sql(features_df, "customer_features", odd)
    assert get_scan_count() == 2


def test_every_tier_is_logged_and_stored(spark, target, caplog):
    tiers = [f"tier {number:03}" for number in range(150)]
    star = create_star(
        spark,
        fact_sales=[make_sale(key, customer_id=key) for key in range(150)],
        dim_customer=[
            {"customer_id": key, "loyalty_tier": tier} for key, tier in enumerate(tiers)
        ],
    )
    with caplog.at_level(logging.INFO, "tillstar"):
        build_customer_features(spark, star, target)
    expected_logs = ["as of 2024-03-01", "Customers per churn label", *tiers]
    assert all(text in caplog.text for text in expected_logs)
    assert Warehouse(spark, target).read(CHURN_PER_TIER).count() == 150
