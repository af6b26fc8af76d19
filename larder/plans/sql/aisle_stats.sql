WITH aisle_stats AS (
  SELECT CAST(aisle_id AS INTEGER) AS aisle_id, aisle, department,
         count(*) AS total_products_ordered, count(DISTINCT product_id) AS unique_products
  FROM staged_order_lines
  GROUP BY aisle_id, aisle, department
  ORDER BY total_products_ordered DESC, aisle_id ASC, aisle ASC NULLS FIRST, department ASC NULLS FIRST
  LIMIT 30
)
SELECT * FROM aisle_stats
