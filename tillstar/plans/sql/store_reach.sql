SELECT
    store_id,
    count(*) AS row_count,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT brand) AS brands
FROM sales
GROUP BY store_id
