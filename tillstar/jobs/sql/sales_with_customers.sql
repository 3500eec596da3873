SELECT
    transaction_id, customer_id, transaction_date, quantity, unit_price, loyalty_tier, signup_date
FROM fact_sales
JOIN dim_customer USING (customer_id)
