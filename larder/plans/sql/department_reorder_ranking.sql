WITH department_stats AS (
  SELECT department_id, department, total_products_ordered, unique_products, reorder_count, order_count,
         CAST(round(CAST(CAST(reorder_count::DOUBLE / total_products_ordered * 100 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS reorder_rate
  FROM (
    SELECT CAST(department_id AS INTEGER) AS department_id, department,
           count(*) AS total_products_ordered,
           count(DISTINCT product_id) AS unique_products,
           CAST(sum(reordered) AS BIGINT) AS reorder_count,
           count(DISTINCT order_id) AS order_count
    FROM staged_order_lines
    GROUP BY department_id, department
  ) AS g
)
SELECT department, CAST(round(CAST(CAST(reorder_rate AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS reorder_rate_pct
FROM department_stats ORDER BY reorder_rate DESC, department_id, department
