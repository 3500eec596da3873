"""Tests for skew diagnosis and for mitigation strategies preserving aggregate results."""

import logging
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    with_scan_counter,
    get_final_plan,
    create_df,
    collect_rows,
    make_sale,
    create_star,
)
from tillstar.jobs.load import generate_warehouse
from tillstar.operators import skew
from tillstar.operators.frequent import heavy_hitters, sample_hot_keys
from tillstar.plans import key_skew
from tillstar.plans.key_skew import diagnose_and_mitigate_skew, revenue_by_store_split
from tillstar.plans.returns import sales_with_return_history
from tillstar.session import scoped_settings
from tillstar.sources.warehouse import Warehouse

MEASURES = {"amount": F.sum, "largest": F.max}
SALTED_SHUFFLE = r"Exchange hashpartitioning\(\w+#\w+, \w+#\w+, "


@pytest.fixture
def rows(spark):
    return spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 5 > 0 THEN id % 9 END AS key",
        "id % 13 AS amount",
        "id % 101 AS largest",
    )


def test_mitigation_tier_boundaries(spark):
    cases = [
        (4.9, 90.0),
        (5.0, 80.0),
        (50.0, 80.0),
        (50.1, 80.0),
        (5.0, 80.01),
        (None, None),
    ]
    summary_df = create_df(
        spark, cases, "max_to_median_ratio double, hot_key_share_pct double"
    )
    assert collect_rows(
        summary_df.select(skew.mitigation_tier(), skew.mitigation_tier(True))
    ) == [
        ("NONE", "NONE"),
        ("AQE", "SALT"),
        ("AQE", "SALT"),
        ("SALT", "SALT"),
        ("SPLIT", "SPLIT"),
        ("NONE", "NONE"),
    ]


def test_skew_summary_uses_lower_median(spark):
    summary = skew.skew_summary(
        create_df(spark, [(4,), (1,), (3,), (2,)], "row_count long")
    ).first()
    assert (summary.median_rows, summary.hot_key_share_pct) == (2, 40.0)


@pytest.mark.parametrize(
    ("hottest", "target_pct", "salts"),
    [(500, 1, 100), (501, 1, 101), (1, 1, 1), (35, 0.7, 10)],
)
def test_salt_count_rounds_up_exactly(spark, hottest, target_pct, salts):
    summary_df = create_df(spark, [(hottest, 1000)], "max_rows long, total_rows long")
    assert (
        summary_df.select(skew.required_salt_count(200, target_pct)).first()[0] == salts
    )


def test_self_join_sizes_match_actual_join(rows):
    subset_df = rows.filter("id < 200")
    expected = subset_df.join(subset_df.select("key"), "key").groupBy("key").count()
    sizes_df = skew.self_join_sizes(subset_df, "key").select(
        "key", F.col("pair_count").cast("long")
    )
    assert_rows_equal(sizes_df, expected)


@pytest.mark.parametrize("salts", [1, 16, 5000])
def test_salted_aggregate_preserves_totals(rows, salts):
    salted_df = skew.salted_aggregate(rows, "key", MEASURES, "id", salts)
    assert_rows_equal(salted_df, skew.plain_aggregate(rows, ["key"], MEASURES))
    assert re.search(SALTED_SHUFFLE, get_final_plan(salted_df))


@pytest.mark.parametrize("hot", [[], [1], [None], [1, 3, None], [404]])
def test_split_aggregate_preserves_totals_and_null_key(rows, hot):
    split_df = skew.split_aggregate(rows, "key", MEASURES, "id", hot, parallelism=5)
    assert_rows_equal(split_df, skew.plain_aggregate(rows, ["key"], MEASURES))


def test_hot_store_uses_configured_parallelism(spark):
    store_ids = [None] * 5 + [7, 7, 3, 3, 9]
    star = create_star(
        spark,
        fact_sales=[make_sale(n, store_id=key) for n, key in enumerate(store_ids)],
    )
    result = revenue_by_store_split(spark, star, hot_parallelism=37)
    assert ", 37), REPARTITION_BY_NUM" in get_final_plan(result)
    assert [row.store_id for row in result.collect() if row.is_hot] == [3]


def test_aqe_splits_skewed_join_before_aggregation(spark, no_broadcast):
    skewed_df = spark.range(40_000, numPartitions=8).selectExpr(
        "if(id % 9 > 0, 1, id) AS key", "id"
    )
    lookup_df = spark.range(100).selectExpr("id AS key")
    original_conf = spark.conf.getAll
    small_partition_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    with scoped_settings(spark, small_partition_conf), skew.adaptive_skew_joins(
        spark, "10k"
    ):
        assert "skew=true" in get_final_plan(
            skewed_df.join(lookup_df, "key").groupBy("key").agg(F.sum("id"))
        )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("hot_store", "hot_sales", "tier"),
    [
        (1, 4, "NONE"),
        (1, 20, "AQE"),
        (1, 60, "SALT"),
        (1, 200, "SPLIT"),
        (None, 200, "SPLIT"),
    ],
)
def test_every_mitigation_tier_preserves_totals(
    spark, caplog, hot_store, hot_sales, tier
):
    store_ids = [hot_store] * hot_sales + list(range(2, 32))
    star = create_star(
        spark,
        fact_sales=[make_sale(n, store_id=key) for n, key in enumerate(store_ids)],
    )
    with caplog.at_level(logging.INFO, "tillstar"):
        result = diagnose_and_mitigate_skew(spark, star)
    expected = [
        (key, store_ids.count(key), 10.0 * store_ids.count(key), tier)
        for key in set(store_ids)
    ]
    assert_rows_equal(
        result.select("store_id", "row_count", "total_net_revenue", "tier"), expected
    )
    assert f"Recommended tier for {len(store_ids)} sales: {tier}" in caplog.text
    plan = f"{get_final_plan(result)} {result.inputFiles()}"
    plan_patterns = {
        "AQE": "tillstar-store-totals",
        "SALT": SALTED_SHUFFLE,
        "SPLIT": "REPARTITION_BY_NUM",
    }
    applied_tiers = [
        name for name, pattern in plan_patterns.items() if re.search(pattern, plan)
    ]
    assert (applied_tiers or ["NONE"]) == [tier]


def test_load_test_covers_every_tier_with_consistent_totals(spark, tiny):
    store_totals_df = key_skew.load_test_skew_tiers(spark, tiny)
    agg_exprs = F.count("*"), F.sum("row_count"), F.sum("total_net_revenue")
    scenarios = sorted(
        collect_rows(store_totals_df.groupBy("hot_share_pct", "tier").agg(*agg_exprs))
    )
    assert [row[:2] for row in scenarios] == [
        (1, "NONE"),
        (10, "AQE"),
        (50, "SALT"),
        (90, "SPLIT"),
    ]
    assert all(
        row[2:] == (200, scenarios[0][3], pytest.approx(scenarios[0][4], abs=2))
        for row in scenarios
    )


def test_generated_warehouse_can_trigger_split_tier(spark, target):
    cutoff = datetime(2024, 1, 9).date()
    generate_warehouse(
        spark, 40_000, 50, target, hot_share=0.9, churner_share=1, cutoff=cutoff
    )
    assert diagnose_and_mitigate_skew(spark, target).first().tier == "SPLIT"
    assert len(Warehouse(spark, target).dates("fact_sales")) == 8


@pytest.mark.parametrize(("partition_size", "shared"), [("10k", "yes"), (None, "no")])
def test_returns_join_splits_hot_customer_partition(
    spark, caplog, partition_size, shared
):
    return_record = {
        "return_id": 1,
        "transaction_id": 1,
        "return_ts": datetime(2024, 2, 1),
    }
    sales = [
        make_sale(sale_id, customer_id=1 if sale_id % 9 else sale_id)
        for sale_id in range(18_000)
    ]
    star = create_star(spark, fact_sales=sales, fact_returns=[return_record])
    small_partition_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    with scoped_settings(spark, small_partition_conf), caplog.at_level(
        logging.INFO, "tillstar"
    ):
        joined_df = sales_with_return_history(spark, star, partition_size)
    assert f"was shared: {shared}" in caplog.text
    assert_rows_equal(
        joined_df.groupBy("prior_returns").count(), [(1, 16_000), (0, 2000)]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_pair_count_raises_on_int64_overflow(spark, monkeypatch, ansi):
    large_counts_df = create_df(
        spark, [(1, 4 * 10**9)], "store_id long, row_count long"
    )
    monkeypatch.setattr(skew, "key_counts", lambda *_: large_counts_df)
    with scoped_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match="too many pairs"):
            key_skew.store_pair_counts(spark, create_star(spark)).collect()


@pytest.mark.parametrize("heavy_rows", ["id < 100", "id >= 19900", "id % 200 = 0"])
def test_heavy_hitters_are_found_in_any_row_order(spark, heavy_rows):
    df = spark.range(20_000, numPartitions=3).selectExpr(
        f"if({heavy_rows}, -1, id) AS a",
        f"if({heavy_rows}, NULL, id) AS b",
        "if(id < 99, -1, id) AS just_too_rare",
    )
    df, get_scan_count = with_scan_counter(df)
    result = heavy_hitters(df, df.columns, 0.005)
    assert_rows_equal(result, [("a", -1, 100), ("b", None, 100)])
    assert get_scan_count() == 2


def test_sample_hot_keys_estimates_share_within_tolerance(spark):
    key_expr = "CASE id % 10 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id END AS k"
    df = spark.range(10**6).selectExpr(key_expr)
    assert sample_hot_keys(df, "k", 0.01) == {-1: pytest.approx(0.1, abs=0.01)}
