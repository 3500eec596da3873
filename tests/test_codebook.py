"""Tests that aggregates over dictionary-encoded values match those over the original values."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_final_plan, create_df, collect_rows
from tillstar.operators.codebook import MAX_VALUES, Codebook, packed_sort_key


@pytest.mark.parametrize("different", [1, 16, 64, 65, MAX_VALUES - 1, MAX_VALUES + 1])
def test_count_distinct_and_max_are_exact_at_any_cardinality(spark, different):
    df = spark.range(8000).selectExpr(
        "if(id < 4000, 0, id % 50) AS key", f"concat('v', id % {different}) AS text"
    )
    df = df.union(create_df(spark, [(0, None), (-1, None)], "key long, text string"))
    codebook = Codebook.learn(df.select("text"))
    assert ("text" in codebook.values) == (different <= MAX_VALUES)

    aggregates = [codebook.count_distinct("text"), codebook.choose("text", F.max)]
    actual = codebook.encode(df, ["text"]).groupBy("key").agg(*aggregates)
    assert_rows_equal(
        actual, df.groupBy("key").agg(F.count_distinct("text"), F.max("text"))
    )
    plan = get_final_plan(actual)
    assert ("ObjectHashAggregate" in plan or "SortAggregate" in plan) == (
        different > MAX_VALUES
    )


def test_all_null_column_has_zero_distinct_count(spark):
    df = create_df(spark, [(None,)], "text string")
    codebook = Codebook.learn(df.select("text"))
    encoded_df = codebook.encode(df, ["text"])
    actual = encoded_df.agg(
        codebook.count_distinct("text"), codebook.choose("text", F.max)
    )
    assert collect_rows(actual) == [(0, None)]


@pytest.mark.parametrize(
    ("extreme", "kind"), [(2**40, "bigint"), (2**63 - 1, "decimal")]
)
def test_packed_sort_key_preserves_multi_column_order(spark, extreme, kind):
    pairs = [
        (major, minor) for major in (-5, 0, 300) for minor in (-extreme, -1, 7, extreme)
    ]
    df = create_df(spark, reversed(pairs), "major int, minor long")
    bounds = [-5, 300, -extreme, extreme]
    keyed_df = df.withColumn(
        "key", packed_sort_key(F.col("major"), F.col("minor"), bounds)
    )
    assert dict(keyed_df.dtypes)["key"].startswith(kind)
    assert collect_rows(keyed_df.orderBy("key").drop("key")) == pairs
