SELECT
    region,
    category,
    count(*) AS transaction_lines,
    sum(booked_net)::DOUBLE AS net_revenue,
    sum(booked_margin)::DOUBLE AS gross_margin
FROM sales
WHERE transaction_date BETWEEN DATE '2024-07-01' AND DATE '2024-09-30'
GROUP BY ALL
