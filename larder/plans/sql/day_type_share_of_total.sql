WITH dow_distribution AS (
  SELECT CAST(order_dow AS SMALLINT) AS order_dow, count(*) AS order_count
  FROM staged_orders GROUP BY order_dow
),
t AS (SELECT CASE WHEN order_dow IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type, CAST(sum(order_count) AS BIGINT) AS total FROM dow_distribution GROUP BY 1)
SELECT day_type, total, CAST(round(CAST(CAST(total * 100.0::DOUBLE / sum(total) OVER () AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS share_pct FROM t
