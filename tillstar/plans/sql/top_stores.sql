SELECT store_id, total_net_revenue, country, region, store_type
FROM store_revenue
LEFT JOIN dim_store USING (store_id)
ORDER BY total_net_revenue DESC, store_id
LIMIT 10
