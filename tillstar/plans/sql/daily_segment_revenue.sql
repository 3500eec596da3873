SELECT
    transaction_date, region, category, loyalty_tier,
    count(*) AS transaction_lines,
    sum(gross)::DOUBLE AS gross_revenue,
    sum(booked_discount)::DOUBLE AS total_discount,
    sum(booked_net)::DOUBLE AS net_revenue,
    sum(booked_margin)::DOUBLE AS gross_margin
FROM sales
GROUP BY ALL
