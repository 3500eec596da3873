SELECT store_id, row_count, total_net_revenue, hot_key_share_pct, max_to_median_ratio, tier
FROM (SELECT *, 'store_id' AS key_column FROM store_revenue)
JOIN key_skew USING (key_column)
