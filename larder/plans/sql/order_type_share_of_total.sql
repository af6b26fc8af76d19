WITH t AS (
  SELECT CASE reordered WHEN 1 THEN 'Reorder' WHEN 0 THEN 'New Order' END AS order_type, count(*) AS total
  FROM staged_order_lines GROUP BY reordered
)
SELECT order_type, total, CAST(round(CAST(CAST(total * 100.0::DOUBLE / sum(total) OVER () AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS share_pct FROM t
