SELECT count(DISTINCT user_id) AS unique_users FROM staged_orders
