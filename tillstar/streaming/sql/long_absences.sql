SELECT
    customer_id,
    transaction_date AS last_purchase_date,
    lead(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date)
        AS comeback_date,
    (coalesce(comeback_date, snapshot_date) - transaction_date)::INTEGER AS gap_days
FROM (
    SELECT DISTINCT customer_id, transaction_date, max(transaction_date) OVER () AS snapshot_date
    FROM fact_sales
)
WHERE customer_id IS NOT NULL
QUALIFY gap_days > 60
