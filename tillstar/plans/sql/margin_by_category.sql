SELECT
    category,
    round(sum(net), 2)::DOUBLE AS total_net_revenue,
    round(sum(net - cost), 2)::DOUBLE AS gross_margin,
    round(
        ((sum(net - cost) * 10000000000)::HUGEINT
            // nullif((sum(net) * 100000)::HUGEINT, 0))::BIGINT * 0.00001,
        4
    )::DOUBLE AS gross_margin_pct
FROM sales
GROUP BY category
ORDER BY gross_margin DESC, category
