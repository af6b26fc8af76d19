WITH dow_distribution AS (
  SELECT CAST(order_dow AS SMALLINT) AS order_dow, count(*) AS order_count
  FROM staged_orders GROUP BY order_dow
)
SELECT * FROM dow_distribution
