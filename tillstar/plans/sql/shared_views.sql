-- Views that several statements build on. Amounts pass through text to be read as decimals.
WITH described AS NOT MATERIALIZED (
    SELECT
        sale.*,
        country, region, store_type, category, brand, unit_cost, loyalty_tier,
        promotion_type, discount_pct,
        quantity * TRY_CAST(unit_price::VARCHAR AS DECIMAL(18, 2))::DECIMAL(20, 2) AS gross,
        quantity * TRY_CAST(unit_cost::VARCHAR AS DECIMAL(18, 2))::DECIMAL(20, 2) AS cost,
        coalesce(TRY_CAST(discount_pct::VARCHAR AS DECIMAL(6, 3)), 0) AS rate
    FROM (
        SELECT *, false AS from_feed FROM fact_sales
        UNION ALL BY NAME
        SELECT * EXCLUDE (delivery_id, changed_ts), true AS from_feed
        FROM fact_sales_feed
        QUALIFY row_number() OVER (
            PARTITION BY transaction_id ORDER BY changed_ts DESC, delivery_id DESC
        ) = 1
    ) AS sale
    LEFT JOIN dim_store USING (store_id)
    LEFT JOIN dim_product USING (product_id)
    LEFT JOIN dim_customer USING (customer_id)
    LEFT JOIN dim_promotion USING (promotion_id)
),
-- Stored sales and the feed's winning versions, with unrounded and booked amounts.
versions AS NOT MATERIALIZED (
    SELECT
        *,
        gross * (1 - rate) AS net,
        round(gross * rate, 2) AS booked_discount,
        gross - round(gross * rate, 2) AS booked_net,
        gross - round(gross * rate, 2) - cost AS booked_margin
    FROM described
),
sales AS (SELECT * FROM versions WHERE NOT from_feed),
merged_sales AS (
    SELECT * FROM versions
    WHERE from_feed OR transaction_id NOT IN (SELECT transaction_id FROM fact_sales_feed)
),
-- Customer features before and after the feed is applied.
feature_versions AS NOT MATERIALIZED (
    SELECT
        is_merged,
        customer_id,
        sum(gross)::DOUBLE AS total_gross_revenue,
        sum(booked_discount)::DOUBLE AS total_discount,
        sum(booked_net)::DOUBLE AS total_revenue,
        sum(cost)::DOUBLE AS total_cost,
        sum(booked_margin)::DOUBLE AS total_gross_margin,
        sum(quantity)::BIGINT AS total_quantity,
        count(*) AS transaction_count,
        count(promotion_type) AS promoted_transaction_count,
        -- Dividing whole numbers to one digit more than needed keeps the rounding exact.
        round((sum(rate) * 100000)::BIGINT // count(*) * 0.00001, 4)::DOUBLE AS avg_discount_pct,
        count(DISTINCT category) AS distinct_categories,
        count(DISTINCT brand) AS distinct_brands,
        count(DISTINCT store_id) AS distinct_stores,
        count(DISTINCT promotion_type) AS distinct_promotion_types,
        max(loyalty_tier) AS loyalty_tier,
        first(region ORDER BY transaction_date, transaction_id)
            FILTER (region IS NOT NULL) AS primary_region,
        min(transaction_date) AS first_purchase_date,
        max(transaction_date) AS last_purchase_date,
        round((sum(booked_net) * 1000)::BIGINT // count(*) * 0.001, 2)::DOUBLE
            AS avg_transaction_value,
        round(
            ((sum(booked_margin) * 10000000)::HUGEINT
                // nullif((sum(booked_net) * 100)::HUGEINT, 0))::BIGINT * 0.00001,
            4
        )::DOUBLE AS gross_margin_pct,
        round(count(promotion_type) * 100000 // count(*) * 0.00001, 4)::DOUBLE
            AS promo_transaction_pct,
        (max(snapshot_date) - min(transaction_date))::INTEGER AS customer_tenure_days,
        (max(snapshot_date) - max(transaction_date))::INTEGER AS days_since_last_purchase,
        (max(snapshot_date) - max(transaction_date) > 60)::INTEGER AS churn_label
    FROM (
        SELECT false AS is_merged, *, max(transaction_date) OVER () AS snapshot_date FROM sales
        UNION ALL
        SELECT true, *, max(transaction_date) OVER () FROM merged_sales
    )
    WHERE customer_id IS NOT NULL
    GROUP BY is_merged, customer_id
),
features AS (SELECT * EXCLUDE (is_merged) FROM feature_versions WHERE NOT is_merged),
complete_customers AS (
    SELECT * FROM (
        SELECT * EXCLUDE (
            loyalty_tier, primary_region, first_purchase_date, last_purchase_date, churn_label
        )
        FROM features
    )
    WHERE COLUMNS(*) IS NOT NULL
),
labelled_customers AS (
    SELECT
        *,
        row_number() OVER by_recency AS recency_position,
        (row_number() OVER by_recency > 0.75 * count(*) OVER ())::INTEGER AS churn_label
    FROM complete_customers
    WINDOW by_recency AS (ORDER BY days_since_last_purchase, customer_id)
),
-- Customers of each label at or below every total revenue.
revenue_thresholds AS (
    SELECT
        total_revenue AS revenue_threshold,
        sum(churn_label) AS positives,
        sum(sum(churn_label)) OVER (ORDER BY total_revenue)::BIGINT AS true_positives,
        sum(sum(1 - churn_label)) OVER (ORDER BY total_revenue)::BIGINT AS false_positives
    FROM labelled_customers
    GROUP BY total_revenue
),
store_revenue AS (
    SELECT store_id, count(*) AS row_count, round(sum(net), 2)::DOUBLE AS total_net_revenue
    FROM sales
    GROUP BY store_id
),
key_counts AS (
    SELECT key_column, key_value, count(*) AS row_count
    FROM (
        SELECT
            store_id, product_id, customer_id, promotion_id,
            transaction_date - DATE '1970-01-01' AS transaction_date
        FROM fact_sales
    )
    UNPIVOT INCLUDE NULLS (
        key_value
        FOR key_column IN (store_id, product_id, customer_id, promotion_id, transaction_date)
    )
    GROUP BY ALL
),
key_skew AS (
    SELECT
        key_column,
        sum(row_count)::BIGINT AS total_rows,
        count(*) AS num_distinct_keys,
        max(row_count) AS max_rows,
        list(row_count ORDER BY row_count)[(count(*) + 1) // 2] AS median_rows,
        min(row_count) AS min_rows,
        round(max_rows * 100000 // total_rows * 0.001, 2)::DOUBLE AS hot_key_share_pct,
        round(max_rows * 100 // median_rows * 0.01, 1)::DOUBLE AS max_to_median_ratio,
        CASE
            WHEN max_to_median_ratio < 5 THEN 'NONE'
            WHEN hot_key_share_pct > 80 THEN 'SPLIT'
            WHEN max_to_median_ratio > 50 THEN 'SALT'
            ELSE 'AQE'
        END AS tier
    FROM key_counts
    GROUP BY key_column
)
