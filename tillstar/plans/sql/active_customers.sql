SELECT
    day.transaction_date,
    day.row_count,
    count(DISTINCT customer_id) FILTER (sale.transaction_date = day.transaction_date) AS buyers,
    count(DISTINCT customer_id) AS active_customers
FROM (SELECT transaction_date, count(*) AS row_count FROM fact_sales GROUP BY 1) AS day
JOIN fact_sales AS sale
    ON sale.transaction_date BETWEEN day.transaction_date - 60 AND day.transaction_date
GROUP BY 1, 2
