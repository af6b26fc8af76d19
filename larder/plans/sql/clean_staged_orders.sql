SELECT order_id, user_id, CAST(order_number AS INTEGER) AS order_number,
       CAST(order_dow AS SMALLINT) AS order_dow, CAST(order_hour_of_day AS SMALLINT) AS order_hour_of_day,
       CASE WHEN isnan(days_since_prior_order) OR isinf(days_since_prior_order) THEN NULL
            ELSE days_since_prior_order END AS days_since_prior_order,
       coalesce(eval_set, 'unknown') AS eval_set, CAST(product_count AS INTEGER) AS product_count
FROM staged_orders
