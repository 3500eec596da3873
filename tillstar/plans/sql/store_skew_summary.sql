SELECT
    max_rows, median_rows, min_rows, num_distinct_keys AS num_distinct_stores,
    hot_key_share_pct, max_to_median_ratio
FROM key_skew
WHERE key_column = 'store_id'
