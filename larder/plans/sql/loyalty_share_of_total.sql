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
),
t AS (SELECT CASE WHEN reorder_rate > 60 THEN 'High Loyalty (>60%)'
              WHEN reorder_rate > 30 THEN 'Medium Loyalty (30-60%)'
              ELSE 'Low Loyalty (<30%)' END AS loyalty_level, count(*) AS total FROM top_products GROUP BY 1)
SELECT loyalty_level, total, CAST(round(CAST(CAST(total * 100.0::DOUBLE / sum(total) OVER () AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS share_pct FROM t
