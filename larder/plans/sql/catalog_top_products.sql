WITH per_product AS (
  SELECT product_id, count(*) AS order_count, CAST(sum(reordered) AS BIGINT) AS reorder_count
  FROM staged_order_lines GROUP BY product_id
)
SELECT p.product_id, c.product_name, p.order_count, p.reorder_count,
       CAST(round(CAST(CAST(p.reorder_count::DOUBLE / p.order_count * 100 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS reorder_rate
FROM per_product p LEFT JOIN product_catalog c ON p.product_id = c.product_id
ORDER BY p.order_count DESC, p.product_id
LIMIT 30
