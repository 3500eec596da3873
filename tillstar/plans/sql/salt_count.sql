SELECT key_column, total_rows, max_rows, ceil(max_rows * 200 / total_rows)::INTEGER AS salts
FROM key_skew
WHERE key_column <> 'transaction_date'
