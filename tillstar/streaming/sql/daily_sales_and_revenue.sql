SELECT
    transaction_date,
    count(*) AS transaction_lines,
    round(sum(net), 2)::DOUBLE AS daily_net_revenue
FROM sales
GROUP BY transaction_date
