SELECT
    transaction_id,
    CASE
        WHEN store_id IS NULL OR product_id IS NULL OR customer_id IS NULL OR quantity IS NULL
            OR unit_price IS NULL OR NOT isfinite(unit_price) THEN 'missing_value'
        WHEN store_id NOT IN (SELECT store_id FROM dim_store) THEN 'unknown_store'
        WHEN product_id NOT IN (SELECT product_id FROM dim_product) THEN 'unknown_product'
        WHEN customer_id NOT IN (SELECT customer_id FROM dim_customer) THEN 'unknown_customer'
        WHEN promotion_id IS NOT NULL
            AND promotion_id NOT IN (SELECT promotion_id FROM dim_promotion)
            THEN 'unknown_promotion'
        WHEN quantity <= 0 OR unit_price::VARCHAR::DECIMAL(38, 2) <= 0 THEN 'bad_amount'
        ELSE 'valid'
    END AS status
FROM fact_sales
