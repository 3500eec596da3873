SELECT
    coalesce(promotion_type, 'no_promotion') AS promotion_type,
    count(*) AS transaction_lines,
    sum(gross)::DOUBLE AS gross_revenue,
    round(sum(gross * rate), 2)::DOUBLE AS total_discount,
    round(sum(net), 2)::DOUBLE AS net_revenue
FROM sales
GROUP BY 1
ORDER BY net_revenue DESC, 1
