WITH cohorts AS (
    SELECT
        customer_id,
        date_trunc('month', min(transaction_date))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM fact_sales
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, transaction_date)::INTEGER AS months_since_first,
    count(DISTINCT customer_id) AS buyers,
    round(buyers * 100000 // max(cohort_size) * 0.00001, 4)::DOUBLE AS retention_rate,
    round(sum(net), 2)::DOUBLE AS total_net_revenue
FROM sales
JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since_first
