WITH top_products AS (
  SELECT product_id, product_name, order_count, reorder_count,
         CAST(round(CAST(CAST(reorder_count::DOUBLE / order_count * 100 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS reorder_rate
  FROM (
    SELECT product_id, product_name, count(*) AS order_count,
           CAST(sum(reordered) AS BIGINT) AS reorder_count
    FROM staged_order_lines
    GROUP BY product_id, product_name
  ) AS g
  ORDER BY order_count DESC, product_id ASC, product_name ASC NULLS FIRST
  LIMIT 30
)
SELECT CASE WHEN count(*) > 0 THEN CAST((2 * sum(CAST(round(reorder_rate * 100) AS BIGINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS avg_reorder_rate FROM top_products
