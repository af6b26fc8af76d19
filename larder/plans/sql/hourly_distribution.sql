WITH hourly_distribution AS (
  SELECT CAST(order_hour_of_day AS SMALLINT) AS order_hour_of_day, count(*) AS order_count
  FROM staged_orders GROUP BY order_hour_of_day
)
SELECT * FROM hourly_distribution
