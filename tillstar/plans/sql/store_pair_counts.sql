SELECT store_id, count(*) * count(*) AS pair_count
FROM fact_sales
WHERE store_id IS NOT NULL
GROUP BY store_id
ORDER BY pair_count DESC, store_id
LIMIT 5
