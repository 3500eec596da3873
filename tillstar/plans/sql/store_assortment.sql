SELECT
    store_id,
    count(DISTINCT product_id)::INTEGER AS product_count,
    list_sort(list_distinct(list(product_id))) AS product_ids
FROM fact_sales
GROUP BY store_id
