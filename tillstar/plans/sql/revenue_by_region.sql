SELECT region, round(sum(net), 2)::DOUBLE AS total_net_revenue
FROM sales
GROUP BY region
ORDER BY total_net_revenue DESC, region
