SELECT loyalty_tier, round(sum(net), 2)::DOUBLE AS total_net_revenue
FROM sales
SEMI JOIN dim_customer USING (customer_id)
GROUP BY loyalty_tier
ORDER BY total_net_revenue DESC, loyalty_tier
