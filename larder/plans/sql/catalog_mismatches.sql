WITH combos AS (
  SELECT product_id, product_name AS line_name, CAST(aisle_id AS INTEGER) AS line_aisle_id,
         CAST(department_id AS INTEGER) AS line_department_id, count(*) AS line_count
  FROM staged_order_lines GROUP BY 1, 2, 3, 4
)
SELECT c.product_id, c.line_name, c.line_aisle_id, c.line_department_id,
       p.product_name AS catalog_name, CAST(p.aisle_id AS INTEGER) AS catalog_aisle_id,
       CAST(p.department_id AS INTEGER) AS catalog_department_id, c.line_count
FROM combos c LEFT JOIN product_catalog p ON c.product_id = p.product_id
WHERE p.product_id IS NULL
   OR c.line_name IS DISTINCT FROM p.product_name
   OR c.line_aisle_id IS DISTINCT FROM CAST(p.aisle_id AS INTEGER)
   OR c.line_department_id IS DISTINCT FROM CAST(p.department_id AS INTEGER)
