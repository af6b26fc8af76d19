SELECT count(*) AS total_orders FROM staged_orders
