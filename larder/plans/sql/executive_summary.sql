WITH aisle_stats AS (
  SELECT CAST(aisle_id AS INTEGER) AS aisle_id, aisle, department,
         count(*) AS total_products_ordered, count(DISTINCT product_id) AS unique_products
  FROM staged_order_lines
  GROUP BY aisle_id, aisle, department
  ORDER BY total_products_ordered DESC, aisle_id ASC, aisle ASC NULLS FIRST, department ASC NULLS FIRST
  LIMIT 30
),
o AS (
  SELECT count(*) AS total_orders, count(DISTINCT user_id) AS unique_users,
         CASE WHEN count(*) > 0 THEN CAST((200 * CAST(sum(product_count) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS avg_basket_size
  FROM staged_orders
), l AS (
  SELECT count(*) AS total_products_ordered,
         CAST(round(CAST(CAST(sum(reordered) * 100.0::DOUBLE / count(*) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS reorder_rate_pct,
         count(DISTINCT product_name) AS unique_products,
         count(DISTINCT department) AS total_departments
  FROM staged_order_lines
)
SELECT o.total_orders, l.total_products_ordered, o.unique_users, o.avg_basket_size, l.reorder_rate_pct,
       l.unique_products, l.total_departments, (SELECT count(*) FROM aisle_stats) AS total_aisles
FROM o, l
