SELECT
    coalesce(max(true_positives + false_positives), 0) AS customers,
    coalesce(max(true_positives), 0) AS positives,
    sum(positives * true_positives / (true_positives + false_positives))
        / nullif(max(true_positives), 0) AS average_precision
FROM revenue_thresholds
