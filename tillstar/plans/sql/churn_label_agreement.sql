SELECT
    churn_label AS rank_label,
    (days_since_last_purchase > 60)::INTEGER AS threshold_label,
    count(*) AS customers,
    round(count(*) * 100000 // sum(count(*)) OVER ()::BIGINT * 0.00001, 4)::DOUBLE
        AS customer_share,
    round(
        (sum(count(*)) OVER (PARTITION BY churn_label) * 100000 // sum(count(*)) OVER ())::BIGINT
            * 0.00001,
        4
    )::DOUBLE AS rank_class_share
FROM labelled_customers
GROUP BY 1, 2
