-- The rank-sum form of the AUC, in which tied values share their mean rank.
WITH ranked AS (
    SELECT
        feature,
        churn_label,
        rank() OVER (PARTITION BY feature ORDER BY value)
            + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mean_rank
    FROM (
        UNPIVOT labelled_customers
        ON COLUMNS(* EXCLUDE (customer_id, recency_position, churn_label))
        INTO NAME feature VALUE value
    )
)
SELECT
    feature,
    (sum(mean_rank * churn_label) - sum(churn_label) * (sum(churn_label) + 1) / 2)
        / nullif(sum(churn_label) * sum(1 - churn_label), 0) AS roc_auc
FROM ranked
GROUP BY feature
