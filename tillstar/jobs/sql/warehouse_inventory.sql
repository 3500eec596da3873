SELECT
    'fact_sales_enriched' AS table_name,
    transaction_date,
    23 AS column_count,
    count(*) AS row_count,
    sum(booked_net)::DOUBLE AS net_revenue,
    sum(booked_margin)::DOUBLE AS gross_margin
FROM sales
GROUP BY transaction_date
UNION ALL SELECT 'fact_sales', transaction_date, 9, count(*), NULL, NULL FROM fact_sales GROUP BY 2
UNION ALL SELECT 'dim_store', NULL, 4, count(*), NULL, NULL FROM dim_store
UNION ALL SELECT 'dim_product', NULL, 4, count(*), NULL, NULL FROM dim_product
UNION ALL SELECT 'dim_promotion', NULL, 3, count(*), NULL, NULL FROM dim_promotion
UNION ALL SELECT 'dim_customer', NULL, 3, count(*), NULL, NULL FROM dim_customer
