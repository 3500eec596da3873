SELECT store_id, coalesce(list(net::DOUBLE ORDER BY net) FILTER (net IS NOT NULL), []) AS nets
FROM sales
GROUP BY store_id
