SELECT
    days_since_last_purchase AS cutoff_days,
    count(*) AS customers_at_cutoff,
    (sum(count(*)) OVER (ORDER BY days_since_last_purchase DESC) - count(*))::BIGINT
        AS churned_customers,
    round(churned_customers * 100000 // (SELECT count(*) FROM features) * 0.00001, 4)::DOUBLE
        AS churn_rate
FROM features
GROUP BY days_since_last_purchase
