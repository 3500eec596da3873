"""Tests for integer money arithmetic against Python's exact Decimal and Fraction results."""

import math
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import create_df, collect_rows, make_sale, create_star
from tillstar.functions.money import (
    to_exact_amount,
    exact_sum,
    round_exact_amount,
    rounded_ratio,
    to_cents,
)
from tillstar.plans.features import spend_features
from tillstar.plans.metrics import daily_revenue

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def round_half_away_from_zero(value: Fraction) -> int:
    return int(math.copysign(1, value)) * math.floor(abs(value) + Fraction(1, 2))


@few_examples
@given(st.lists(st.integers(-(10**12), 10**12), min_size=50, max_size=200))
@example([10050, -10050, 26750, 49, 50, -50, 0, 12345678912350])
def test_to_cents_matches_decimal_half_up_rounding(spark, ten_thousandths):
    decimal_prices = [Decimal(unscaled) / 10000 for unscaled in ten_thousandths]
    prices_df = create_df(
        spark, [(float(price),) for price in decimal_prices], "price double"
    )
    expected = [
        (int((price * 100).to_integral_value(ROUND_HALF_UP)),)
        for price in decimal_prices
    ]
    assert collect_rows(prices_df.select(to_cents("price"))) == expected


def test_to_cents_returns_null_for_nan_and_infinity(spark):
    prices_df = create_df(
        spark, [(math.nan,), (math.inf,), (-math.inf,), (None,)], "price double"
    )
    assert (
        collect_rows(prices_df.repartition(2).select(to_cents("price")))
        == [(None,)] * 4
    )


@pytest.mark.parametrize("price", [1e17, -1e300])
def test_to_cents_raises_on_int64_overflow(spark, price):
    with pytest.raises(Exception, match="too large"):
        create_df(spark, [(price,)], "price double").select(to_cents("price")).collect()


@few_examples
@given(
    st.lists(st.tuples(st.integers(-(10**9), 10**9), st.integers(-40, 40)), min_size=50)
)
@example([(1, 20000), (-1, 20000), (1, -20000), (1, 20001), (5, 0)])
@example(
    [(4 * 10**18 + 2 * 10**14, 4 * 10**18), (4 * 10**18 + 2 * 10**14 - 1, 4 * 10**18)]
)
def test_ratios_round_exactly(spark, pairs):
    ratios_df = create_df(spark, pairs, "a long, b long").select(
        rounded_ratio(F.col("a"), F.col("b"), 4)
    )
    expected = [
        (round_half_away_from_zero(Fraction(a * 10000, b)) / 10000 if b else None,)
        for a, b in pairs
    ]
    assert collect_rows(ratios_df) == expected


@few_examples
@given(
    st.lists(
        st.lists(st.integers(-8, 8).map(lambda n: n * 250), min_size=1), min_size=30
    )
)
@example(
    [
        [500],
        [-500],
        [1000, -500],
        [-1000, 500],
        [499],
        [-499],
        [-999, -501],
        [2001, -501],
    ]
)
def test_totals_round_half_away_from_zero_after_summing(spark, groups):
    rows = [(key, amount) for key, amounts in enumerate(groups) for amount in amounts]
    amounts_df = create_df(spark, rows, "key int, net long").withColumn(
        "net", to_exact_amount(F.col("net"))
    )
    totals_df = (
        amounts_df.groupBy("key").agg(exact_sum("net").alias("net")).orderBy("key")
    )
    expected = [
        (round_half_away_from_zero(Fraction(sum(group), 1000)) / 100,)
        for group in groups
    ]
    assert collect_rows(totals_df.select(round_exact_amount("net"))) == expected


def test_exact_sum_supports_millicent_totals_beyond_int64(spark):
    millicents_per_row = 8 * 10**18 + 999
    amounts_df = spark.range(100).select(
        to_exact_amount(F.lit(millicents_per_row)).alias("net")
    )
    total = amounts_df.agg(exact_sum("net").alias("net")).first().net
    assert total.cents * 1000 + total.rest == 100 * millicents_per_row


def test_daily_revenue_and_spend_features_round_differently(spark):
    star = create_star(
        spark,
        fact_sales=[make_sale(i, unit_price=10.05, promotion_id=1) for i in range(3)],
        dim_promotion=[{"promotion_id": 1, "discount_pct": 0.1}],
    )
    assert daily_revenue(spark, star).first().daily_net_revenue == 27.14
    assert spend_features(spark, star).first().total_revenue == 27.12
