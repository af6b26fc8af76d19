WITH ranked AS (
  SELECT department_id, department,
         row_number() OVER (PARTITION BY order_id ORDER BY add_to_cart_order, product_id, department_id, department) AS place
  FROM staged_order_lines
), counted AS (
  SELECT department_id, department, count(*) FILTER (place = 1) AS n FROM ranked GROUP BY 1, 2
)
SELECT CAST(department_id AS INTEGER) AS department_id, department, n AS first_item_baskets,
       CAST(round(CAST(CAST(n * 100.0::DOUBLE / (SELECT count(DISTINCT order_id) FROM staged_order_lines) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS share_pct
FROM counted
