SELECT
    store_id,
    total_net_revenue,
    store_id IS NOT NULL
        AND row_number() OVER (ORDER BY store_id IS NULL, row_count DESC, store_id) = 1 AS is_hot
FROM store_revenue
ORDER BY total_net_revenue DESC, store_id
