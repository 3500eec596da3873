SELECT customer_id, loyalty_tier, primary_region
FROM features
