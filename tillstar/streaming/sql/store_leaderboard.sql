SELECT
    row_number() OVER (ORDER BY total_net_revenue DESC, store_id)::INTEGER AS store_rank,
    store_id, total_net_revenue, country, region, store_type
FROM store_revenue
LEFT JOIN dim_store USING (store_id)
QUALIFY store_rank <= 10
