WITH returned AS (
    SELECT customer_id, return_ts::DATE AS day,
           CASE WHEN isfinite(refund_amount) THEN refund_amount::VARCHAR::DECIMAL(18, 2) END AS refund
    FROM (SELECT DISTINCT * FROM fact_returns) JOIN fact_sales USING (transaction_id)
)
SELECT transaction_id, sale.customer_id, transaction_date,
       count(day) AS prior_returns,
       sum(refund)::DOUBLE AS prior_refund,
       transaction_date - max(day) AS days_since_last_return
FROM fact_sales AS sale
LEFT JOIN returned ON returned.customer_id = sale.customer_id AND day < transaction_date
GROUP BY transaction_id, sale.customer_id, transaction_date
