"""Tests for distributed row numbering and running totals against plain window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_final_plan
from tillstar.operators.ordering import (
    top_n_predicate,
    top_n_per_group_predicate,
    with_row_number,
    running_totals,
    top_per_group,
)
from tillstar.session import scoped_settings

NUM_ROWS = 6000


@pytest.fixture
def rows(spark):
    """Skewed rows: half are in one group, most share a timestamp; groups and amounts can be null."""
    return spark.range(NUM_ROWS, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN concat('g\"', id % 97) END AS team",
        "TIMESTAMP_NTZ '2024-09-29 02:30' - INTERVAL 1 MICROSECOND * if(id % 5 = 0, id, 0) AS at",
        "if(id < 2500 OR id % 11 = 0, NULL, hash(id) % 1000) AS amount",
    )


@pytest.mark.parametrize("by", [[], ["team"]])
def test_running_totals_match_window_functions(rows, by):
    window = Window.partitionBy(*by).orderBy("at", "id")
    expected_df = rows.select(
        "*", F.row_number().over(window), F.sum("amount").over(window)
    )
    sum_exprs = {"position": F.lit(1), "total": F.col("amount")}
    assert_rows_equal(running_totals(rows, ["at", "id"], sum_exprs, by), expected_df)


def test_row_number_sorts_nulls_first(rows):
    expected_df = rows.select("*", F.row_number().over(Window.orderBy("amount", "id")))
    assert_rows_equal(with_row_number(rows, ["amount", "id"], "position"), expected_df)


@pytest.mark.parametrize("size", [0, 1])
def test_row_number_handles_empty_and_single_row_inputs(spark, size):
    numbered_df = with_row_number(spark.range(size), ["id"], "position")
    assert [row.position for row in numbered_df.collect()] == [1] * size


def test_row_number_spreads_skewed_group_across_partitions(spark, rows):
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = with_row_number(rows, ["at", "id"], "position", ["team"])
        partition_counts = (
            numbered_df.groupBy(F.spark_partition_id())
            .agg(F.count("position"))
            .collect()
        )
    assert max(size for _, size in partition_counts) < NUM_ROWS / 3


@pytest.mark.parametrize("size", [0, 1, 4499, NUM_ROWS])
def test_top_n_predicate_breaks_ties(rows, size):
    top_df = rows.filter(top_n_predicate(rows, [rows.at, rows.id], size))
    assert_rows_equal(top_df, rows.orderBy("at", "id").limit(size))


def test_top_n_per_group_predicate_applies_separate_limits(rows):
    group_key = F.nullif(F.col("id") % 4, F.lit(3))
    limits = {0: 700, 1: 0, None: 1500}
    top_df = rows.filter(
        top_n_per_group_predicate(rows, [rows.amount, rows.id], group_key, limits)
    )
    expected = [
        tuple(row)
        for value, limit in limits.items()
        for row in rows.filter(group_key.eqNullSafe(value))
        .orderBy("amount", "id")
        .take(limit)
    ]
    assert_rows_equal(top_df, expected)


def test_ordering_scales_to_many_shuffle_partitions(spark):
    df = spark.range(40_000).selectExpr("id", "id % 3 AS at")
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "8192"}):
        top_df = df.filter(top_n_predicate(df, [df.at, df.id], 1234))
        numbered_df = with_row_number(df, ["at", "id"], "position").filter(
            "position <= 1234"
        )
        assert_rows_equal(numbered_df.drop("position"), top_df)


@pytest.mark.parametrize("k", [3, 1200])
def test_top_per_group_matches_window_function(rows, k):
    order_by = [F.desc("amount"), F.asc("id")]
    rank = F.row_number().over(Window.partitionBy("team").orderBy(*order_by))
    expected = [
        row for row in map(tuple, rows.select("*", rank).collect()) if row[-1] <= k
    ]
    assert_rows_equal(top_per_group(rows, ["team"], order_by, k, "rank"), expected)


def test_top_per_group_prunes_before_shuffle(rows):
    plan = get_final_plan(top_per_group(rows, ["team"], [F.desc("id")], 3, "rank"))
    assert "row_number(), 3, Partial" in plan.split("Exchange")[-1]
