"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import database, collect_rows, make_sale, create_star
from tillstar.plans.activity import active_customers_approx
from tillstar.plans.features import diversity_features
from tillstar.plans.stores import store_basket_percentiles, store_reach_approx
from tillstar.statements import load_statement


@pytest.fixture(params=["typical", "odd"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def get_exact_results(source: str, statement_name: str) -> dict:
    with database(source) as connection:
        return {
            row[0]: row[1:]
            for row in connection.sql(load_statement(statement_name)).fetchall()
        }


def assert_estimates(result_df, expected: dict, num_exact_cols: int) -> None:
    actual = {row[0]: row[1:] for row in result_df.collect()}
    assert actual.keys() == expected.keys()
    assert all(
        actual[key][:num_exact_cols] == expected[key][:num_exact_cols]
        for key in expected
    )
    for col_index in range(num_exact_cols, len(result_df.columns) - 1):
        pairs = [(actual[key][col_index], expected[key][col_index]) for key in expected]
        assert all((estimate == 0) == (exact == 0) for estimate, exact in pairs)
        assert all(
            abs(estimate - exact) <= max(5, 0.3 * exact) for estimate, exact in pairs
        )
        num_within_tolerance = sum(
            abs(estimate - exact) <= max(2, 0.15 * exact) for estimate, exact in pairs
        )
        assert num_within_tolerance >= 0.95 * len(pairs)


def test_approx_store_reach_within_error_bounds(spark, source):
    assert_estimates(
        store_reach_approx(spark, source), get_exact_results(source, "store_reach"), 1
    )


def test_approx_active_customers_within_error_bounds(spark, source):
    expected = get_exact_results(source, "active_customers")
    assert_estimates(active_customers_approx(spark, source), expected, 1)


def test_approx_diversity_features_within_error_bounds(spark, source):
    approx_df = diversity_features(spark, source, approximate=True)
    assert_estimates(approx_df, get_exact_results(source, "diversity_features"), 0)


def test_active_customers_uses_60_day_window_and_excludes_guests(spark):
    guest_sales = [
        make_sale(n, day, customer_id=None)
        for n, day in ((2, "2024-03-01"), (3, "2024-03-02"))
    ]
    star = create_star(spark, fact_sales=[make_sale(1, "2024-01-01"), *guest_sales])
    daily_df = active_customers_approx(spark, star).orderBy("transaction_date")
    assert [row[1:] for row in collect_rows(daily_df)] == [
        (1, 1, 1),
        (1, 0, 1),
        (1, 0, 0),
    ]


def test_basket_percentiles_are_observed_values_within_rank_tolerance(spark, source):
    baskets_by_store = get_exact_results(source, "sorted_store_baskets")
    actual = store_basket_percentiles(spark, source).collect()
    assert {row.store_id for row in actual} == baskets_by_store.keys()
    for store_id, priced_count, *percentiles in actual:
        (net_amounts,) = baskets_by_store[store_id]
        assert priced_count == len(net_amounts)
        if not net_amounts:
            assert percentiles == [None] * 3
            continue
        assert percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = bisect_left(net_amounts, value) + 1
            max_rank = bisect_right(net_amounts, value)
            tolerance = 1 + 0.001 * priced_count
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * priced_count
                <= max_rank + tolerance
            )
