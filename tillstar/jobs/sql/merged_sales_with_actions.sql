SELECT
    transaction_id, store_id, product_id, customer_id, promotion_id, quantity, unit_price,
    transaction_ts, transaction_date,
    CASE
        WHEN NOT from_feed THEN 'kept'
        WHEN transaction_id IN (SELECT transaction_id FROM fact_sales) THEN 'updated'
        ELSE 'inserted'
    END AS merge_action
FROM merged_sales
