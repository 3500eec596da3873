SELECT churn_label, count(*) AS customers
FROM features
GROUP BY churn_label
ORDER BY churn_label
