SELECT
    loyalty_tier,
    count(*) AS customers,
    round(sum(churn_label)::BIGINT * 100000 // count(*) * 0.00001, 4)::DOUBLE AS churn_rate,
    round(
        (sum(total_revenue::DECIMAL(18, 2)) * 1000)::BIGINT
            // nullif(count(total_revenue), 0) * 0.001,
        2
    )::DOUBLE AS avg_total_revenue
FROM features
GROUP BY loyalty_tier
ORDER BY loyalty_tier NULLS FIRST
