SELECT
    store_id,
    count(*) AS sale_count,
    count(sale_returns) AS returned_sales,
    coalesce(sum(sale_returns), 0)::BIGINT AS return_count,
    sum(refund)::DOUBLE AS total_refund,
    round(sum(net), 2)::DOUBLE AS total_net_revenue,
    round(returned_sales * 100000 // sale_count * 0.00001, 4)::DOUBLE AS return_rate
FROM sales
LEFT JOIN (
    SELECT
        transaction_id,
        count(*) AS sale_returns,
        sum(TRY_CAST(refund_amount::VARCHAR AS DECIMAL(18, 2))) AS refund
    FROM (SELECT DISTINCT ON (return_id) * FROM fact_returns)
    GROUP BY transaction_id
) USING (transaction_id)
GROUP BY store_id
