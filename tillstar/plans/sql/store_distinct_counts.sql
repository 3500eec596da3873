SELECT
    store_id,
    count(*) AS row_count,
    count(DISTINCT customer_id) AS distinct_customers,
    count(DISTINCT product_id) AS distinct_products,
    count(DISTINCT transaction_date) AS trading_days
FROM fact_sales
GROUP BY store_id
