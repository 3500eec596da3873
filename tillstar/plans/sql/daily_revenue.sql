SELECT transaction_date, round(sum(net), 2)::DOUBLE AS daily_net_revenue
FROM sales
GROUP BY transaction_date
ORDER BY transaction_date
