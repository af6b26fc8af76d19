WITH hours AS (
  SELECT DISTINCT order_id, order_hour_of_day FROM staged_orders
), counted AS (
  SELECT CAST(l.department_id AS INTEGER) AS department_id, l.department,
         CAST(h.order_hour_of_day AS SMALLINT) AS order_hour_of_day, count(*) AS line_count
  FROM staged_order_lines l JOIN hours h ON l.order_id = h.order_id
  GROUP BY 1, 2, 3
)
SELECT department_id, department, order_hour_of_day, line_count,
       CAST(round(CAST(CAST(line_count * 100.0::DOUBLE / sum(line_count) OVER (PARTITION BY department_id, department)
            AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS share_pct
FROM counted ORDER BY department_id, department, order_hour_of_day
