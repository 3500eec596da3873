SELECT
    customer_id,
    loyalty_tier,
    signup_date,
    CASE
        WHEN customer_id IN (SELECT customer_id FROM dim_customer) THEN 'updated' ELSE 'inserted'
    END AS merge_action
FROM dim_customer_feed
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_ts DESC, change_id DESC) = 1
UNION ALL
SELECT *, 'kept' FROM dim_customer ANTI JOIN dim_customer_feed USING (customer_id)
