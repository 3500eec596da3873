SELECT
    category,
    coalesce(promotion_type, 'no_promotion') AS promotion_type,
    count(*) AS transaction_lines,
    count(*) FILTER (booked_margin < 0) AS loss_lines,
    sum(booked_discount)::DOUBLE AS total_discount,
    sum(booked_net)::DOUBLE AS net_revenue,
    sum(booked_margin)::DOUBLE AS gross_margin,
    round(
        ((sum(booked_margin) * 10000000)::HUGEINT
            // nullif((sum(booked_net) * 100)::HUGEINT, 0))::BIGINT * 0.00001,
        4
    )::DOUBLE AS gross_margin_pct
FROM sales
GROUP BY 1, 2
