SELECT
    customer_id,
    count(*) AS transaction_count,
    round(sum(net), 2)::DOUBLE AS total_net_revenue,
    dim_customer.loyalty_tier,
    signup_date
FROM sales
LEFT JOIN dim_customer USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
ORDER BY total_net_revenue DESC, customer_id
LIMIT 10
