WITH listed (key_column, key_value, is_listed) AS (
    SELECT 'store_id', store_id, true FROM dim_store
    UNION ALL SELECT 'product_id', product_id, true FROM dim_product
    UNION ALL SELECT 'customer_id', customer_id, true FROM dim_customer
    UNION ALL SELECT 'promotion_id', promotion_id, true FROM dim_promotion
)
SELECT
    key_column,
    coalesce(sum(row_count) FILTER (key_value IS NULL), 0)::BIGINT AS null_rows,
    coalesce(sum(row_count) FILTER (is_listed), 0)::BIGINT AS matched_rows,
    (SELECT count(*) FROM fact_sales) - null_rows - matched_rows AS orphan_rows,
    count(key_value) FILTER (is_listed IS NULL) AS orphan_keys,
    count(*) FILTER (row_count IS NULL) AS unused_keys
FROM key_counts
FULL JOIN listed USING (key_column, key_value)
WHERE key_column <> 'transaction_date'
GROUP BY key_column
