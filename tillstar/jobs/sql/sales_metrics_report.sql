WITH grouped (metric, group_key, gross, net, cost) AS (
    SELECT 'revenue_by_region', region, gross, net, cost FROM sales
    UNION ALL SELECT 'revenue_by_category', category, gross, net, cost FROM sales
    UNION ALL SELECT 'margin_by_category', category, gross, net, cost FROM sales
    UNION ALL SELECT 'avg_basket_value', NULL, gross, net, cost FROM sales
    UNION ALL SELECT 'daily_revenue', transaction_date::VARCHAR, gross, net, cost FROM sales
    UNION ALL
    SELECT 'promotion_performance', coalesce(promotion_type, 'no_promotion'), gross, net, cost
    FROM sales
    UNION ALL
    SELECT 'revenue_by_loyalty_tier', loyalty_tier, gross, net, cost
    FROM sales
    SEMI JOIN dim_customer USING (customer_id)
    UNION ALL
    SELECT 'top_stores', store_id::VARCHAR, gross, net, cost
    FROM sales
    SEMI JOIN (FROM store_revenue ORDER BY total_net_revenue DESC, store_id LIMIT 10) AS best
        ON sales.store_id IS NOT DISTINCT FROM best.store_id
),
measured AS (
    SELECT
        metric,
        group_key,
        round(sum(net), 2)::DOUBLE AS total_net_revenue,
        total_net_revenue AS daily_net_revenue,
        total_net_revenue AS net_revenue,
        round(sum(net - cost), 2)::DOUBLE AS gross_margin,
        round(
            ((sum(net - cost) * 10000000000)::HUGEINT
                // nullif((sum(net) * 100000)::HUGEINT, 0))::BIGINT * 0.00001,
            4
        )::DOUBLE AS gross_margin_pct,
        round(((sum(net) * 100000)::HUGEINT // nullif(count(net), 0))::BIGINT * 0.00001, 2)::DOUBLE
            AS avg_basket_value,
        count(*)::DOUBLE AS transaction_lines,
        sum(gross)::DOUBLE AS gross_revenue,
        round(sum(gross - net), 2)::DOUBLE AS total_discount
    FROM grouped
    GROUP BY metric, group_key
)
SELECT metric, group_key, measure, value
FROM measured
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (metric, group_key))))
WHERE list_contains(
    CASE metric
        WHEN 'margin_by_category' THEN ['total_net_revenue', 'gross_margin', 'gross_margin_pct']
        WHEN 'avg_basket_value' THEN ['avg_basket_value']
        WHEN 'daily_revenue' THEN ['daily_net_revenue']
        WHEN 'promotion_performance'
            THEN ['transaction_lines', 'gross_revenue', 'total_discount', 'net_revenue']
        ELSE ['total_net_revenue']
    END,
    measure
)
