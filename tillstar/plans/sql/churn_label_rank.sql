SELECT customer_id, days_since_last_purchase, recency_position, churn_label
FROM labelled_customers
