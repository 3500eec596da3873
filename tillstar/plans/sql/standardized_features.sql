SELECT
    customer_id,
    coalesce(
        (COLUMNS(* EXCLUDE (customer_id)) - avg(COLUMNS(* EXCLUDE (customer_id))) OVER ())
            / nullif(stddev_pop(COLUMNS(* EXCLUDE (customer_id))) OVER (), 0),
        0
    )
FROM (SELECT * EXCLUDE (days_since_last_purchase) FROM complete_customers)
