SELECT category, round(sum(net), 2)::DOUBLE AS total_net_revenue
FROM sales
GROUP BY category
ORDER BY total_net_revenue DESC, category
