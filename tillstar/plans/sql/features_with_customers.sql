SELECT dim_customer.*, transaction_count, total_revenue, days_since_last_purchase, churn_label
FROM dim_customer
LEFT JOIN features USING (customer_id)
