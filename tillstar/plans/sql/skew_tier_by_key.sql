SELECT
    key_column, num_distinct_keys, max_rows, median_rows, hot_key_share_pct, max_to_median_ratio,
    tier AS join_tier,
    replace(tier, 'AQE', 'SALT') AS wide_tier
FROM key_skew
