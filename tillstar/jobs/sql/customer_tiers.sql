SELECT customer_id, loyalty_tier FROM dim_customer
