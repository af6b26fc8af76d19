WITH departments AS (
  SELECT department_id, department, sum(reordered)::DOUBLE / count(*) * 100 AS rate
  FROM staged_order_lines GROUP BY 1, 2
), aisles AS (
  SELECT aisle_id, aisle, department_id, department, count(*) AS n, sum(reordered)::DOUBLE / count(*) * 100 AS rate
  FROM staged_order_lines GROUP BY 1, 2, 3, 4
)
SELECT CAST(a.aisle_id AS INTEGER) AS aisle_id, a.aisle, CAST(a.department_id AS INTEGER) AS department_id, a.department,
       a.n AS total_products_ordered, a.rate AS reorder_rate, d.rate AS department_reorder_rate,
       a.rate / nullif(d.rate, 0) AS reorder_lift
FROM aisles a JOIN departments d USING (department_id, department)
