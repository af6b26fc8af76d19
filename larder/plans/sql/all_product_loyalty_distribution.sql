WITH g AS (
  SELECT count(*) AS lines, CAST(round(CAST(CAST(sum(reordered)::DOUBLE / count(*) * 100 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS reorder_rate
  FROM staged_order_lines GROUP BY product_id, product_name
)
SELECT CASE WHEN reorder_rate > 60 THEN 'High Loyalty (>60%)'
              WHEN reorder_rate > 30 THEN 'Medium Loyalty (30-60%)'
              ELSE 'Low Loyalty (<30%)' END AS loyalty_level, count(*) AS product_count, CAST(sum(lines) AS BIGINT) AS line_count
FROM g GROUP BY 1 ORDER BY product_count DESC
