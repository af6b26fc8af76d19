WITH hourly_distribution AS (
  SELECT CAST(order_hour_of_day AS SMALLINT) AS order_hour_of_day, count(*) AS order_count
  FROM staged_orders GROUP BY order_hour_of_day
)
SELECT CASE WHEN order_hour_of_day BETWEEN 0 AND 5 THEN 'Late Night (00-05)'
              WHEN order_hour_of_day BETWEEN 6 AND 11 THEN 'Morning (06-11)'
              WHEN order_hour_of_day BETWEEN 12 AND 17 THEN 'Afternoon (12-17)'
              WHEN order_hour_of_day BETWEEN 18 AND 23 THEN 'Evening (18-23)' END AS period, CAST(sum(order_count) AS BIGINT) AS total_orders
FROM hourly_distribution GROUP BY 1 ORDER BY total_orders DESC
