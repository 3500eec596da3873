SELECT
    transaction_id,
    store_id,
    row_number() OVER in_time AS sale_number,
    round(sum(net) OVER in_time, 2)::DOUBLE AS running_net_revenue
FROM sales
WINDOW in_time AS (PARTITION BY store_id ORDER BY transaction_ts, transaction_id)
