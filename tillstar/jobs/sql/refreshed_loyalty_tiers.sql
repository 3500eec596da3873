WITH changes AS (
    SELECT customer_id, loyalty_tier AS new_tier, true AS in_feed
    FROM dim_customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_ts DESC, change_id DESC) = 1
), retiered AS (
    SELECT *, if(in_feed, new_tier, loyalty_tier) AS tier FROM sales LEFT JOIN changes USING (customer_id)
)
SELECT transaction_id, customer_id, transaction_date, booked_net::DOUBLE AS net_revenue,
       loyalty_tier AS previous_tier, tier AS loyalty_tier, tier AS feature_tier,
       tier IS DISTINCT FROM retiered.loyalty_tier AS is_changed
FROM retiered
