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
SELECT row_number() OVER (ORDER BY order_count DESC, product_id ASC, product_name ASC NULLS FIRST) AS ranking, product_name AS product,
       order_count AS total_orders, CAST(round(CAST(CAST(reorder_rate AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS reorder_rate_pct,
       CASE WHEN reorder_rate > 70 THEN 'Excellent' WHEN reorder_rate > 50 THEN 'Good'
            WHEN reorder_rate > 30 THEN 'Average' ELSE 'Low' END AS reorder_category
FROM top_products ORDER BY ranking
