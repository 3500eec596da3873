SELECT
    key_column,
    row_number() OVER (PARTITION BY key_column ORDER BY row_count DESC, key_value)::INTEGER
        AS key_rank,
    key_value,
    row_count
FROM key_counts
WHERE key_column <> 'transaction_date'
QUALIFY key_rank <= 5
