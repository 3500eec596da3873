SELECT
    store_id,
    row_number() OVER (PARTITION BY store_id ORDER BY round(sum(net), 2) DESC, customer_id)::INTEGER
        AS customer_rank,
    customer_id,
    round(sum(net), 2)::DOUBLE AS total_net_revenue
FROM sales
WHERE store_id IS NOT NULL AND customer_id IS NOT NULL
GROUP BY store_id, customer_id
QUALIFY customer_rank <= 10
