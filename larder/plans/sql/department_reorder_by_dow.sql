WITH days AS (
  SELECT DISTINCT order_id, order_dow FROM staged_orders
)
SELECT CAST(l.department_id AS INTEGER) AS department_id, l.department, CAST(d.order_dow AS SMALLINT) AS order_dow,
       count(*) AS line_count, CAST(sum(l.reordered) AS BIGINT) AS reorder_count,
       CAST(round(CAST(CAST(sum(l.reordered)::DOUBLE / count(*) * 100 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS reorder_rate
FROM staged_order_lines l JOIN days d ON l.order_id = d.order_id
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
