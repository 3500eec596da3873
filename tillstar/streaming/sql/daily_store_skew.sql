SELECT
    transaction_date,
    sum(lines)::BIGINT AS row_count,
    first(store_id ORDER BY lines DESC, store_id) AS hot_store_id,
    max(lines) AS max_rows,
    list(lines ORDER BY lines)[(count(*) + 1) // 2] AS median_rows,
    round(max_rows * 100000 // row_count * 0.001, 2)::DOUBLE AS hot_key_share_pct,
    round(max_rows * 100 // median_rows * 0.01, 1)::DOUBLE AS max_to_median_ratio,
    CASE
        WHEN max_to_median_ratio < 5 THEN 'NONE'
        WHEN hot_key_share_pct > 80 THEN 'SPLIT'
        WHEN max_to_median_ratio > 50 THEN 'SALT'
        ELSE 'AQE'
    END AS tier
FROM (SELECT transaction_date, store_id, count(*) AS lines FROM fact_sales GROUP BY ALL)
GROUP BY transaction_date
