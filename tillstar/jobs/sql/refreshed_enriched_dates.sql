SELECT
    transaction_date,
    count(*) AS row_count,
    sum(booked_net)::DOUBLE AS net_revenue,
    sum(booked_margin)::DOUBLE AS gross_margin,
    transaction_date IN (
        SELECT versions.transaction_date
        FROM versions
        SEMI JOIN fact_sales_feed USING (transaction_id)
    ) AS is_refreshed
FROM merged_sales
GROUP BY transaction_date
