"""Tests for synthetic data ranges, distributions, column independence and determinism."""

import math
from datetime import date, datetime
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_final_plan
from tillstar.jobs.load import generate_star_warehouse
from tillstar.plans import synthetic
from tillstar.plans.key_skew import diagnose_and_mitigate_skew
from tillstar.plans.quality import foreign_key_audit
from tillstar.sources.schemas import SCHEMAS
from tillstar.sources.star import open_star


def assert_independent_shares(df, shares: dict[str, float]) -> None:
    """Assert that predicates match their expected row fractions and are pairwise independent."""
    joint_shares = {
        f"({a}) AND ({b})": shares[a] * shares[b] for a, b in combinations(shares, 2)
    }
    expected = shares | joint_shares
    row_count, *match_counts = df.selectExpr(
        "count(*)", *(f"count_if({c})" for c in expected)
    ).first()
    observed = {
        condition: matches / row_count
        for condition, matches in zip(expected, match_counts)
    }
    assert observed == pytest.approx(expected, abs=2 / math.sqrt(row_count))


def extremes(df, column: str) -> tuple:
    return tuple(df.agg(F.min(column), F.max(column)).first())


def test_generated_sales_match_schema_and_distributions(spark, typical):
    sales_df = synthetic.generate_sales(spark, typical)
    assert sales_df.schema.toNullable() == SCHEMAS["fact_sales"]
    assert "Exchange" not in get_final_plan(sales_df)
    expected_ranges = {
        "transaction_id": (1, 50_000),
        "store_id": (1, 200),
        "product_id": (1, 5000),
        "customer_id": (1, 5000),
        "promotion_id": (1, 50),
        "quantity": (1, 10),
        "transaction_date": (date(2024, 1, 1), date(2024, 12, 30)),
    }
    assert {
        column: extremes(sales_df, column) for column in expected_ranges
    } == expected_ranges
    assert extremes(sales_df, "transaction_ts")[0] < datetime(2024, 1, 1, 1)
    assert sales_df.filter(
        "unit_price NOT BETWEEN 10 AND 500 OR unit_price <> round(unit_price, 2) "
        "OR extract(SECOND FROM transaction_ts) % 1 <> 0"
    ).isEmpty()
    expected_shares = {
        "transaction_id <= 25000": 0.5,
        "store_id = 1": 0.5,
        "product_id % 2 = 0": 0.5,
        "customer_id <= 1000": 0.2,
        "promotion_id IS NULL": 0.7,
        "quantity <= 3": 0.3,
        "unit_price < 255": 0.5,
        "transaction_date < DATE '2024-07-01'": 182 / 365,
    }
    assert_independent_shares(sales_df, expected_shares)


def test_generated_customers_are_deterministic_and_match_distributions(spark, typical):
    customers_df = synthetic.generate_customers(spark, typical)
    assert extremes(customers_df, "customer_id") == (1, 5000)
    large_customers_df = synthetic.customers(spark, 90_000)
    assert_rows_equal(customers_df, large_customers_df.filter("customer_id <= 5000"))
    assert extremes(large_customers_df, "signup_date") == (
        date(2018, 1, 1),
        date(2025, 12, 29),
    )
    expected_shares = {
        "loyalty_tier = 'gold'": 0.25,
        "signup_date < '2021-12-31'": 0.5,
        "customer_id % 2 = 0": 0.5,
    }
    assert_independent_shares(large_customers_df, expected_shares)


def test_generated_dimensions_cover_full_value_ranges(spark):
    star = synthetic.generate_star(spark, synthetic.StarSize(sales=10, customers=10))
    cardinalities = dict(
        country=7, region=5, store_type=4, category=8, brand=100, promotion_type=5
    )
    for column, count in cardinalities.items():
        assert star.domains(column)[0].distinct().count() == count
    low, high = extremes(star.table("dim_product"), "unit_cost")
    assert 1 <= low < 2 and 190 < high <= 191
    low, high = extremes(star.table("dim_promotion"), "discount_pct")
    assert 0 <= low < 0.1 and 0.4 < high <= 0.5


def test_generated_warehouse_has_churn_skew_and_no_orphan_keys(spark, typical, target):
    inventory_df = generate_star_warehouse(spark, typical, target)
    inventory = {row[0]: row[1:] for row in inventory_df.collect()}
    sales_count = inventory["fact_sales"][1]
    assert sales_count / 50_000 == pytest.approx(0.9, abs=0.012)
    assert inventory == {
        "dim_store": (4, 200, 0),
        "dim_product": (4, 5000, 0),
        "dim_promotion": (3, 50, 0),
        "dim_customer": (3, 5000, 0),
        "fact_sales": (9, sales_count, 0),
        "fact_sales_enriched": (23, sales_count, 0),
    }
    assert {row.orphan_rows for row in foreign_key_audit(spark, target).collect()} == {
        0
    }
    assert diagnose_and_mitigate_skew(spark, target).first().tier == "SALT"


def test_inject_hot_store_reassigns_sales_deterministically(spark, typical):
    skewed_df = synthetic.inject_hot_store(spark, typical)
    sales_df = open_star(spark, typical).sales()
    original_keys_df = skewed_df.select("transaction_id", "original_store_id")
    assert_rows_equal(original_keys_df, sales_df.select("transaction_id", "store_id"))
    assert skewed_df.filter(
        "store_id IS DISTINCT FROM if(is_moved, 1, original_store_id)"
    ).isEmpty()
    store_counts_df = skewed_df.rollup("original_store_id").agg(
        F.count("*"), F.count_if("is_moved")
    )
    for _, row_count, moved_count in store_counts_df.collect():
        assert moved_count / row_count == pytest.approx(
            0.5, abs=3 / math.sqrt(row_count)
        )
    assert_rows_equal(
        skewed_df,
        synthetic.with_hot_store(sales_df.repartition(5)).select(skewed_df.columns),
    )


def test_inject_churn_drops_post_cutoff_sales_for_20_pct_of_customers(spark, typical):
    sales_df = open_star(spark, typical).sales()
    retained_df = synthetic.inject_churn(spark, typical)
    churn_eligible = "transaction_date >= '2024-07-01' AND customer_id IS NOT NULL"
    assert_rows_equal(
        retained_df.filter(f"NOT ({churn_eligible})"),
        sales_df.filter(f"NOT ({churn_eligible})"),
    )

    counts_before, counts_after = (
        dict(df.filter(churn_eligible).groupBy("customer_id").count().collect())
        for df in (sales_df, retained_df)
    )
    assert counts_after.items() <= counts_before.items()
    assert len(counts_after) / len(counts_before) == pytest.approx(
        0.8, abs=2 / math.sqrt(len(counts_before))
    )
    assert synthetic.with_churn(retained_df).count() == retained_df.count()
