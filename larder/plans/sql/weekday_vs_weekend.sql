WITH dow_distribution AS (
  SELECT CAST(order_dow AS SMALLINT) AS order_dow, count(*) AS order_count
  FROM staged_orders GROUP BY order_dow
)
SELECT CASE WHEN order_dow IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type, CAST(sum(order_count) AS BIGINT) AS total_orders
FROM dow_distribution GROUP BY 1 ORDER BY total_orders DESC
