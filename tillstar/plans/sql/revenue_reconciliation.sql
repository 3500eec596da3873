SELECT
    transaction_date,
    round(sum(net), 2)::DOUBLE AS metric_net_revenue,
    sum(booked_net)::DOUBLE AS booked_net_revenue,
    (sum(booked_net) - round(sum(net), 2))::DOUBLE AS difference,
    count(*) FILTER (net <> booked_net) AS differing_sales
FROM sales
GROUP BY transaction_date
