WITH gaps AS (
    SELECT
        transaction_date,
        lead(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date) AS comeback
    FROM fact_sales
    WHERE customer_id IS NOT NULL
)
SELECT
    date_trunc('month', transaction_date + 61)::DATE AS churn_month,
    count(*) AS churns,
    count(comeback) AS comebacks,
    round(comebacks * 100000 // churns * 0.00001, 4)::DOUBLE AS comeback_rate
FROM gaps
WHERE coalesce(comeback - 1, (SELECT max(transaction_date) FROM fact_sales)) - transaction_date > 60
GROUP BY churn_month
