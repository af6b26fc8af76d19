WITH dow_distribution AS (
  SELECT CAST(order_dow AS SMALLINT) AS order_dow, count(*) AS order_count
  FROM staged_orders GROUP BY order_dow
)
SELECT CASE order_dow WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
                      WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' END AS day,
       order_count AS total_orders, order_dow
FROM dow_distribution ORDER BY order_dow
