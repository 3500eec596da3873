SELECT
    transaction_id, store_id, customer_id,
    round(store_net, 2)::DOUBLE AS store_net_revenue,
    round(customer_net, 2)::DOUBLE AS customer_net_revenue,
    net::DOUBLE / nullif(store_net, 0)::DOUBLE AS store_share,
    net::DOUBLE / nullif(customer_net, 0)::DOUBLE AS customer_share
FROM sales
LEFT JOIN (SELECT store_id, sum(net) AS store_net FROM sales GROUP BY 1) USING (store_id)
LEFT JOIN (SELECT customer_id, sum(net) AS customer_net FROM sales GROUP BY 1) USING (customer_id)
