SELECT key_column, key_value, row_count AS estimated_rows
FROM key_counts
WHERE key_column <> 'transaction_date' AND row_count >= 0.005 * (SELECT count(*) FROM fact_sales)
