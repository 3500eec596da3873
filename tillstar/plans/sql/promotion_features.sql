SELECT
    customer_id, transaction_count, promoted_transaction_count, promo_transaction_pct,
    avg_discount_pct
FROM features
