WITH hourly_distribution AS (
  SELECT CAST(order_hour_of_day AS SMALLINT) AS order_hour_of_day, count(*) AS order_count
  FROM staged_orders GROUP BY order_hour_of_day
)
SELECT CASE WHEN order_hour_of_day IN (10, 11, 14, 15, 16, 17) THEN 'Peak Hours' ELSE 'Off-Peak Hours' END AS category, CAST(sum(order_count) AS BIGINT) AS total_orders
FROM hourly_distribution GROUP BY 1 ORDER BY total_orders DESC
