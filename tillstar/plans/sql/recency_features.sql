SELECT
    customer_id,
    (SELECT max(transaction_date) FROM fact_sales) AS snapshot_date,
    first_purchase_date, last_purchase_date, customer_tenure_days, days_since_last_purchase,
    churn_label
FROM features
