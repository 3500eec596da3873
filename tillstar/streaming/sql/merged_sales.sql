SELECT
    transaction_id, store_id, product_id, customer_id, promotion_id, quantity, unit_price,
    transaction_ts, transaction_date
FROM merged_sales
