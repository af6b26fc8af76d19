WITH hourly_distribution AS (
  SELECT CAST(order_hour_of_day AS SMALLINT) AS order_hour_of_day, count(*) AS order_count
  FROM staged_orders GROUP BY order_hour_of_day
),
t AS (SELECT CASE WHEN order_hour_of_day IN (10, 11, 14, 15, 16, 17) THEN 'Peak Hours' ELSE 'Off-Peak Hours' END AS category, CAST(sum(order_count) AS BIGINT) AS total FROM hourly_distribution GROUP BY 1)
SELECT category, total, CAST(round(CAST(CAST(total * 100.0::DOUBLE / sum(total) OVER () AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS share_pct FROM t
