SELECT
    customer_id,
    days_since_last_purchase,
    quantile_disc(days_since_last_purchase, 0.75) OVER () AS cutoff_days,
    (days_since_last_purchase > cutoff_days)::INTEGER AS churn_label
FROM features
