SELECT customer_id, distinct_categories, distinct_brands, distinct_stores, distinct_promotion_types
FROM features
