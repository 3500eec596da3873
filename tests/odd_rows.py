"""Synthetic star schema data with a high proportion of edge cases.

Covers nulls in every nullable column, NaN and infinite amounts, prices with extra decimal places,
rounding ties, negative and zero amounts, unmatched and negative IDs, strings that differ only in
case or Unicode normalization form, ordering ties and duplicates. The data is also skewed: one
store, one customer, one timestamp and one corrected sale each account for a third of their table.
"""

import random
from datetime import date, datetime, timedelta

NAN, INFINITY = float("nan"), float("inf")
LARGE_ID = 2**40

PRICES = [10.05, 0.05, 19.99, 250.0, 1.005, 2.675, -1.005, 0.004, 0.0, 98765.43]
PRICES += [None, NAN, INFINITY]
DAYS = [
    date(2024, 1, 1) + timedelta(days)
    for days in (0, 59, 60, 121, 182, 273, 274, 304, 305)
]
LAST_DAY = date(2024, 12, 31)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all eight source tables."""
    rng = random.Random(seed)
    customer_ids = [-3, 0, *range(LARGE_ID, LARGE_ID + 150)]
    sales = [_generate_sale(rng, LARGE_ID + 3 * i, customer_ids) for i in range(900)]
    sales += [row | {"transaction_id": row["transaction_id"] + 1} for row in sales[:20]]
    # The last day has only a guest sale. Another day's only sale is moved to a new date by the feed.
    sales.append(
        _generate_sale(rng, -1, customer_ids, LAST_DAY) | {"customer_id": None}
    )
    sales.append(
        _generate_sale(rng, -2, customer_ids, date(2024, 6, 6))
        | {"customer_id": LARGE_ID - 1}
    )
    # Add a store with only null amounts, and a store and customer whose amounts sum to zero.
    sales.append(
        _generate_sale(rng, -3, customer_ids) | {"store_id": 77, "unit_price": None}
    )
    net_zero_fields = {
        "store_id": 78,
        "customer_id": LARGE_ID - 2,
        "unit_price": 5.0,
        "promotion_id": 1,
    }
    sales += [
        _generate_sale(rng, n, customer_ids) | net_zero_fields | {"quantity": q}
        for n, q in ((-4, 3), (-5, -3))
    ]
    rng.shuffle(sales)
    transaction_ids = [
        row["transaction_id"] for row in sales if row["transaction_id"] > 0
    ]

    return {
        "fact_sales": sales,
        "dim_store": _generate_stores(rng),
        "dim_product": _generate_products(rng),
        "dim_promotion": _generate_promotions(),
        "dim_customer": [
            _generate_customer(rng, key)
            for key in [*customer_ids[:-15], 5, 6, LARGE_ID - 1]
        ],
        "fact_sales_feed": _generate_sales_feed(rng, transaction_ids, customer_ids),
        "dim_customer_feed": _generate_customer_feed(rng, customer_ids),
        "fact_returns": _generate_returns(rng, transaction_ids),
    }


def _skewed_choice(rng: random.Random, values: list):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_sale(
    rng: random.Random, key: int, customer_ids: list, day: date | None = None
) -> dict:
    day = day or _skewed_choice(rng, DAYS)
    hour = 0 if day == DAYS[0] else rng.choice([0, 2, 23])
    return {
        "transaction_id": key,
        "store_id": _skewed_choice(rng, [*range(1, 16), -7, LARGE_ID, None]),
        "product_id": rng.choice([*range(1, 34), None]),
        "customer_id": _skewed_choice(rng, [*customer_ids, None, None, None]),
        "promotion_id": _skewed_choice(rng, [None, *range(1, 12)]),
        "quantity": rng.choice([1, 1, 1, 2, 3, 7, 199, 0, -1, -3, None]),
        "unit_price": (
            rng.choice(PRICES) if rng.random() < 0.6 else rng.randrange(1, 9999) / 100
        ),
        "transaction_ts": datetime(day.year, day.month, day.day, hour, 30),
        "transaction_date": day,
    }


def _generate_stores(rng: random.Random) -> list[dict]:
    return [
        {
            "store_id": key,
            "country": rng.choice(["XA", "xa", None]),
            "region": rng.choice(["North", "north", "North ", "Süd", "Süd", "", None]),
            "store_type": rng.choice(["depot", "kiosk", None]),
        }
        for key in [*range(1, 14), -7, 40, 77]
    ]


def _generate_products(rng: random.Random) -> list[dict]:
    return [
        {
            "product_id": key,
            "category": rng.choice(["toys", "Toys", "home", "", 'it\'s "new"', None]),
            "brand": rng.choice(
                ["Café", "Café", "acme", "ACME", "x" * 2000, "", None]
            ),
            "unit_cost": rng.choice(
                [4.0, 0.335, 12.5, 7.77, 60.0, 0.0, None, NAN, -INFINITY]
            ),
        }
        for key in [*range(1, 31), 99]
    ]


def _generate_promotions() -> list[dict]:
    promotions = [
        ("coupon", 0.1),
        ("Coupon", 0.5),
        ("coupon", 0.0),
        ("bundle", None),
        (None, 0.25),
        ("bundle", 0.1235),
        ("", NAN),
        ("no_promotion", 0.333),
        ("giveaway", 1.0),
    ]
    return [
        {
            "promotion_id": key,
            "promotion_type": promotion_type,
            "discount_pct": discount,
        }
        for key, (promotion_type, discount) in enumerate(promotions, start=1)
    ]


def _generate_customer(rng: random.Random, key: int) -> dict:
    return {
        "customer_id": key,
        "loyalty_tier": rng.choice(["gold", "Gold", "gold ", "starter", "", None]),
        "signup_date": rng.choice([date(2019, 5, 5), LAST_DAY, None]),
    }


def _generate_change_timestamp(rng: random.Random) -> dict:
    return {"changed_ts": datetime(2025, 1, rng.randint(1, 3))}


def _generate_sales_feed(
    rng: random.Random, transaction_ids: list[int], customer_ids: list
) -> list[dict]:
    keys = [*transaction_ids[:40], *range(2 * LARGE_ID, 2 * LARGE_ID + 30)]
    days = [*DAYS[-2:], date(2025, 1, 5)]
    versions = [
        _generate_sale(rng, _skewed_choice(rng, keys), customer_ids, rng.choice(days))
        for _ in range(160)
    ]
    versions.append(_generate_sale(rng, -2, customer_ids, DAYS[-1]))
    feed_rows = [
        row | _generate_change_timestamp(rng) | {"delivery_id": n}
        for n, row in enumerate(versions)
    ]
    return _add_duplicates(rng, feed_rows)


def _generate_customer_feed(rng: random.Random, customer_ids: list) -> list[dict]:
    keys = customer_ids[-40:]
    versions = [
        _generate_customer(rng, _skewed_choice(rng, keys))
        | _generate_change_timestamp(rng)
        | {"change_id": n}
        for n in range(90)
    ]
    return _add_duplicates(rng, versions)


def _generate_returns(rng: random.Random, transaction_ids: list[int]) -> list[dict]:
    returns = [
        {
            "return_id": return_id,
            "transaction_id": _skewed_choice(rng, [*transaction_ids[:60], None, 12345]),
            "store_id": rng.choice([1, 2, None]),
            "quantity": rng.choice([1, None]),
            "refund_amount": rng.choice(PRICES),
            "return_ts": datetime(2025, 1, 9),
            "note": rng.choice([None, "too\nsmall"]),
        }
        for return_id in range(120)
    ]
    return _add_duplicates(rng, returns)
