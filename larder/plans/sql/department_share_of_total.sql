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
),
others AS (
  SELECT CASE WHEN rn <= 5 THEN department ELSE 'Others' END AS category,
         CAST(sum(total_products_ordered) AS BIGINT) AS total
  FROM (SELECT department, total_products_ordered,
               row_number() OVER (ORDER BY total_products_ordered DESC, department_id ASC, department ASC NULLS FIRST) AS rn
        FROM department_stats) AS n
  GROUP BY 1
)
SELECT category, total, CAST(round(CAST(CAST(total * 100.0::DOUBLE / sum(total) OVER () AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS share_pct FROM others
