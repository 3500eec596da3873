SELECT
    transaction_id, store_id, product_id, customer_id, promotion_id, quantity, unit_price,
    transaction_ts, transaction_date,
    country, region, store_type, category, brand, unit_cost, loyalty_tier, promotion_type,
    discount_pct,
    gross::DOUBLE AS gross_revenue,
    cost::DOUBLE AS cost,
    booked_discount::DOUBLE AS discount_amount,
    booked_net::DOUBLE AS net_revenue,
    booked_margin::DOUBLE AS gross_margin
FROM sales
