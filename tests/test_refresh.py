"""Tests that change feed jobs are idempotent, order-independent and resumable after interruption."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    with_scan_counter,
    write_source_tables,
    drop_catalog_entries,
    create_df,
    collect_rows,
    make_sale,
    shuffled_for_writes,
    count_shuffled_rows,
    stopped_in,
    list_table_files,
    version,
)
from tillstar.jobs import churn, refresh
from tillstar.jobs.feature_table import build_customer_features
from tillstar.jobs.load import get_or_load_sales
from tillstar.operators.logistic import LogisticModel
from tillstar.plans.enrichment import enrich
from tillstar.plans.features import features_from_star
from tillstar.sources.schemas import CUSTOMER_FEATURES, CUSTOMERS, ENRICHED_SALES, SALES
from tillstar.sources.star import open_star
from tillstar.sources.warehouse import Warehouse


def match_feed_commit(table: str):
    return lambda name, metadata: name == table and bool(metadata.get("label"))


@pytest.fixture
def one_change(tmp_path) -> str:
    """Source with 100 silver customers, three sales each, and feeds updating one sale and one tier."""
    tier_change = {
        "change_id": 1,
        "changed_ts": datetime(2025, 1, 2),
        "loyalty_tier": "gold",
    }
    tables = {
        SALES: [make_sale(i, customer_id=i % 100) for i in range(300)],
        CUSTOMERS: [{"customer_id": i, "loyalty_tier": "silver"} for i in range(100)],
        "fact_sales_feed": [version(1, 1, make_sale(7, customer_id=7, quantity=2))],
        "dim_customer_feed": [tier_change | {"customer_id": 9}],
    }
    return write_source_tables(tmp_path / "in", tables)


def test_merge_keeps_latest_record_by_change_time_then_delivery_order(
    spark, tmp_path, target
):
    feed = [
        version(9, 1, make_sale(1, quantity=2)),
        version(3, 5, make_sale(1, "2024-03-02", quantity=3)),
        version(4, 5, make_sale(1, "2024-03-02", quantity=None)),
        version(4, 5, make_sale(1, "2024-03-02", quantity=None)),
        version(5, 1, make_sale(3, "2024-03-02")),
    ]
    existing_sales = [make_sale(1), make_sale(2, "2024-01-01")]
    source = write_source_tables(
        tmp_path / "in",
        {"fact_sales": existing_sales, "fact_sales_feed": feed},
        files=2,
    )
    get_or_load_sales(open_star(spark, source), Warehouse(spark, target))
    unaffected_files = {
        file
        for file in list_table_files(spark, target, SALES)
        if "2024-01-01" in str(file)
    }

    merged_df = refresh.merge_late_sales(spark, source, target)
    assert_rows_equal(
        merged_df.select(
            "transaction_id", "transaction_date", "quantity", "merge_action"
        ),
        [
            (1, date(2024, 3, 2), None, "updated"),
            (2, date(2024, 1, 1), 1, "kept"),
            (3, date(2024, 3, 2), 1, "inserted"),
        ],
    )
    assert unaffected_files and unaffected_files <= list_table_files(
        spark, target, SALES
    )


def test_empty_feed_leaves_sales_unchanged(spark, tmp_path):
    merged_df = refresh.merge_late_sales(
        spark, write_source_tables(tmp_path, {"fact_sales": [make_sale(1)]})
    )
    assert collect_rows(merged_df) == [(*make_sale(1).values(), "kept")]


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize(
    ("job", "table", "name"),
    [
        (refresh.merge_late_sales, SALES, "merged_sales_with_actions"),
        (refresh.refresh_enriched_dates, ENRICHED_SALES, "refreshed_enriched_dates"),
        (refresh.upsert_customers, CUSTOMERS, "merged_customers"),
    ],
)
def test_resumed_merge_matches_uninterrupted_run(
    spark, odd, target, job, table, name, after
):
    with stopped_in(Warehouse, "_publish", match_feed_commit(table), after):
        job(spark, odd, target)
    drop_catalog_entries(spark, target)
    assert_matches_sql(job(spark, odd, target), name, odd)


def test_second_feed_merges_into_result_of_first(spark, tmp_path, target):
    def apply_feed(folder: str, *sales: dict) -> list[tuple]:
        feed = [version(i, 1, row) for i, row in enumerate(sales)]
        source = write_source_tables(tmp_path / folder, {"fact_sales_feed": feed})
        merged_df = refresh.merge_late_sales(spark, source, target)
        return sorted(
            collect_rows(merged_df.select("transaction_id", "quantity", "merge_action"))
        )

    assert apply_feed("first", make_sale(1), make_sale(2)) == [
        (1, 1, "inserted"),
        (2, 1, "inserted"),
    ]
    assert apply_feed("second", make_sale(2, quantity=5)) == [
        (1, 1, "kept"),
        (2, 5, "updated"),
    ]


def test_incremental_date_refresh_matches_full_rebuild(spark, odd, target):
    refresh.refresh_enriched_dates(spark, odd, target)
    merged_df = refresh.merge_late_sales(spark, odd, target).drop("merge_action")
    rebuilt_df = enrich(open_star(spark, odd), merged_df)
    assert_rows_equal(Warehouse(spark, target).read(ENRICHED_SALES), rebuilt_df)


def test_stale_features_are_recomputed_after_enriched_sales_refresh(spark, odd, target):
    build_customer_features(spark, odd, target)
    refresh.refresh_enriched_dates(spark, odd, target)
    with stopped_in(
        Warehouse, "_publish", lambda table, *_: table == CUSTOMER_FEATURES
    ):
        refresh.refresh_customer_features(spark, odd, target)
    features_df = refresh.refresh_customer_features(spark, odd, target)
    assert_matches_sql(features_df, "refreshed_customer_features", odd)
    assert Warehouse(spark, target).read(refresh.STALE_CUSTOMERS).count() == 0


def test_feature_refresh_scans_sales_history_once(
    spark, no_broadcast, odd, target, monkeypatch
):
    build_customer_features(spark, odd, target)
    refresh.refresh_enriched_dates(spark, odd, target)
    warehouse = Warehouse(spark, target)
    original_read, (history_df, get_scan_count) = warehouse.read, with_scan_counter(
        warehouse.read(ENRICHED_SALES)
    )
    monkeypatch.setattr(
        warehouse,
        "read",
        lambda table: history_df if table == ENRICHED_SALES else original_read(table),
    )
    refresh.recompute_stale_features(warehouse)
    assert get_scan_count() == 1
    assert_matches_sql(
        original_read(CUSTOMER_FEATURES), "refreshed_customer_features", odd
    )


def test_tier_refresh_resumes_after_interruption_between_table_commits(
    spark, odd, target
):
    build_customer_features(spark, odd, target)
    with stopped_in(Warehouse, "_publish", lambda table, _: table == CUSTOMER_FEATURES):
        refresh.refresh_loyalty_tiers(spark, odd, target)
    tiers_df = refresh.refresh_loyalty_tiers(spark, odd, target)
    assert_matches_sql(tiers_df, "refreshed_loyalty_tiers", odd)


def test_resumed_daily_run_matches_full_rebuild_scored_by_existing_model(
    spark, odd, target
):
    star = open_star(spark, odd)
    warehouse = Warehouse(spark, target)
    with stopped_in(
        Warehouse, "_publish", match_feed_commit(ENRICHED_SALES), after=True
    ):
        churn.refresh_churn_scores(spark, odd, target)
    assert not warehouse.has(churn.SCORES)
    model = LogisticModel.from_frame(warehouse.read(churn.MODEL))
    scores_df = churn.refresh_churn_scores(spark, odd, target)

    assert_matches_sql(warehouse.read(SALES), "merged_sales", odd)
    customers_df = refresh.upsert_customers(spark, odd).drop("merge_action")
    assert_rows_equal(warehouse.read(CUSTOMERS), customers_df)
    merged_star = star.with_table(SALES, warehouse.read(SALES)).with_table(
        CUSTOMERS, customers_df
    )
    assert_rows_equal(warehouse.read(ENRICHED_SALES), enrich(merged_star))
    features_df = features_from_star(merged_star)
    assert_rows_equal(warehouse.read(CUSTOMER_FEATURES), features_df)
    probability = F.round(model.probability(), 4)
    expected_df = features_df.select(
        *scores_df.columns[:6], probability.isNotNull(), probability
    )
    assert_rows_equal(scores_df, expected_df)


def test_merge_does_not_shuffle_unchanged_sales_in_date_partition(
    spark, no_broadcast, one_change
):
    with shuffled_for_writes("unit_price") as shuffled_row_counts:
        merged_df = refresh.merge_late_sales(spark, one_change)
    assert 0 < shuffled_row_counts[SALES] < 30
    assert_matches_sql(merged_df, "merged_sales_with_actions", one_change)


def test_tier_refresh_does_not_shuffle_sales_of_unchanged_customers(
    spark, no_broadcast, one_change
):
    with shuffled_for_writes("transaction_id") as shuffled_row_counts:
        tiers_df = refresh.refresh_loyalty_tiers(spark, one_change)
    assert 0 < shuffled_row_counts[ENRICHED_SALES] < 30
    assert 0 < count_shuffled_rows(tiers_df, "transaction_id") < 30
    assert_matches_sql(tiers_df, "refreshed_loyalty_tiers", one_change)


@pytest.mark.parametrize("filter_words", [0, 100])
def test_buyer_tiers_match_left_join_with_inconsistent_tables(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr("tillstar.operators.lookup._MAX_WORDS", filter_words)
    sale_tiers = [
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, "a"),
        (4, None),
        (5, "a"),
        (6, "a"),
        (None, "a"),
    ]
    sales_schema = "transaction_id long, customer_id long, loyalty_tier string"
    sales_df = create_df(
        spark, [(i, *row) for i, row in enumerate(sale_tiers)], sales_schema
    )
    buyer_tiers = [
        (1, "a", "a"),
        (2, "a", "a"),
        (4, None, "a"),
        (5, None, None),
        *[(6, "a", "a")] * 2,
    ]
    buyers_df = create_df(
        spark, buyer_tiers, "customer_id long, one string, other string"
    )
    expected_df = sales_df.join(buyers_df, "customer_id", "left")
    assert_rows_equal(
        refresh.with_buyer_tiers(sales_df, buyers_df).select(expected_df.columns),
        expected_df,
    )


def test_feature_refresh_does_not_shuffle_unaggregated_sales(
    spark, no_broadcast, one_change
):
    dimensions = {
        "dim_store": [{"store_id": 1, "region": "North"}],
        "dim_product": [{"product_id": 1, "category": "toys", "brand": "brand_1"}],
        "dim_promotion": [{"promotion_id": 1, "promotion_type": "bogo"}],
    }
    write_source_tables(
        one_change,
        dimensions | {SALES: [make_sale(300, customer_id=7, promotion_id=1)]},
    )
    with shuffled_for_writes("transaction_id") as shuffled_row_counts:
        features_df = refresh.refresh_customer_features(spark, one_change)
    assert shuffled_row_counts[CUSTOMER_FEATURES] == 0
    assert_matches_sql(features_df, "refreshed_customer_features", one_change)
