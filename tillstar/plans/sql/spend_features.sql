SELECT
    customer_id, total_gross_revenue, total_discount, total_revenue, total_cost, total_gross_margin,
    total_quantity, transaction_count, avg_transaction_value, gross_margin_pct
FROM features
