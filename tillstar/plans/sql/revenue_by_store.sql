SELECT store_id, total_net_revenue
FROM store_revenue
ORDER BY total_net_revenue DESC, store_id
