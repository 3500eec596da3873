SELECT
    revenue_threshold,
    true_positives,
    false_positives,
    true_positives / (true_positives + false_positives) AS "precision",
    true_positives / nullif(max(true_positives) OVER (), 0) AS recall,
    false_positives / nullif(max(false_positives) OVER (), 0) AS false_positive_rate
FROM revenue_thresholds
