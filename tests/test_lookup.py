"""Tests that lookups match plain joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_final_plan
from tillstar.operators.lookup import (
    bucketed_join,
    fits_broadcast,
    grouped_lookup,
    bloom_filter_predicate,
    lookup,
    semi_join,
    key_range_predicate,
    anti_join,
)
from tillstar.session import scoped_settings
from tillstar.sources.warehouse import Warehouse

NUM_ROWS = 30_000
HOT_KEY = 2**40


@pytest.fixture
def skewed(spark):
    """Skewed rows: a third share one hot key, a third have null keys, and some are unmatched."""
    key_expr = f"CASE id % 3 WHEN 0 THEN {HOT_KEY} WHEN 1 THEN NULL ELSE {HOT_KEY} + id % 1100 END AS key"
    return spark.range(NUM_ROWS).selectExpr("id", key_expr)


@pytest.fixture
def table(spark):
    return spark.range(HOT_KEY, HOT_KEY + 1000).selectExpr(
        "id AS key", "id % 7 AS value"
    )


def test_lookup_broadcasts_small_table(skewed, table):
    joined_df = lookup(skewed, table, "key", "id")
    assert "BroadcastHashJoin" in get_final_plan(joined_df)
    assert_rows_equal(joined_df, skewed.join(table, "key", "left"))


def test_fits_broadcast_respects_threshold(spark, table):
    assert fits_broadcast(table)
    assert not fits_broadcast(spark.range(10**9))
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert not fits_broadcast(table)


def test_lookup_without_broadcast_matches_left_join(no_broadcast, skewed, table):
    joined_df = lookup(skewed, table, "key", "id")
    assert "Broadcast" not in get_final_plan(joined_df)
    assert_rows_equal(joined_df, skewed.join(table, "key", "left"))


def test_lookup_uses_shuffled_hash_join_when_partitions_fit_in_memory(
    spark, skewed, table
):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        joined_df = lookup(skewed, table, "key", "id")
        assert "ShuffledHashJoin" in get_final_plan(joined_df)
    assert_rows_equal(joined_df, skewed.join(table, "key", "left"))


def test_lookup_spreads_hot_and_null_keys_across_partitions(
    spark, no_broadcast, skewed, table
):
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_counts_df = (
            lookup(skewed, table, "key", "id").groupBy(F.spark_partition_id()).count()
        )
        assert max(size for _, size in partition_counts_df.collect()) < NUM_ROWS / 4


def test_lookup_handles_empty_input(no_broadcast, skewed, table):
    assert lookup(skewed.limit(0), table, "key", "id").count() == 0


def test_semi_join_matches_builtin_left_semi(no_broadcast, skewed, table):
    assert_rows_equal(
        semi_join(skewed, table, "key", "id"), skewed.join(table, "key", "left_semi")
    )


def test_anti_join_matches_builtin_left_anti(no_broadcast, skewed, table):
    expected_df = skewed.join(table, "key", "left_anti").select(*skewed.columns)
    assert_rows_equal(anti_join(skewed, table, "key"), expected_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df, df = (spark.range(0, 200_000, step).toDF("key") for step in (20, 1))
    filtered_df = df.filter(bloom_filter_predicate(keys_df, "key"))
    assert filtered_df.join(keys_df, "key").count() == 10_000
    assert filtered_df.count() < 10_000 + 0.01 * 190_000


def test_joins_are_correct_beyond_bloom_filter_capacity(
    monkeypatch, no_broadcast, skewed, table
):
    monkeypatch.setattr("tillstar.operators.lookup._MAX_WORDS", 2)
    matched_df = semi_join(skewed, table, "key", "id")
    assert_rows_equal(matched_df, skewed.join(table, "key", "left_semi"))
    assert_rows_equal(anti_join(skewed, table, "key").unionByName(matched_df), skewed)


def test_outlier_key_does_not_widen_key_ranges(spark):
    df = spark.range(100_000).toDF("key")
    keys_df = df.filter("key = 7 OR key >= 99000")
    assert_rows_equal(df.filter(key_range_predicate(keys_df, "key")), keys_df)


@pytest.mark.parametrize("with_hot_key", [False, True])
def test_bucketed_join_avoids_shuffle(spark, target, skewed, table, with_hot_key):
    df = skewed if with_hot_key else skewed.filter("id % 3 > 0")
    warehouse = Warehouse(spark, target)
    warehouse.write_bucketed("many", df, "key", 8)
    warehouse.write_bucketed("one", table, "key", 8)

    joined_df = bucketed_join(warehouse.read("many"), warehouse.read("one"), "key", 8)
    plan = get_final_plan(joined_df)
    assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan
    assert ("BroadcastHashJoin" in plan) == with_hot_key
    assert_rows_equal(joined_df, df.join(table, "key"))


@pytest.mark.parametrize("buckets", [1, 4])
def test_grouped_lookup_isolates_groups_in_balanced_partitions(
    no_broadcast, skewed, table, buckets
):
    joined_df = grouped_lookup(skewed, table, "key", "id", F.col("id"), 2, buckets)
    assert_rows_equal(joined_df, skewed.join(table, "key", "left"))
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id(), F.col("id") % 2).count().collect()
    )
    assert (
        len(partition_counts)
        == len({partition_id for partition_id, _, _ in partition_counts})
        == 2 * buckets
    )
    assert max(size for _, _, size in partition_counts) < 1.2 * NUM_ROWS / len(
        partition_counts
    )
