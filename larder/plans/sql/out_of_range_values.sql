WITH bad AS (
  SELECT 'staged_orders' AS table_name, 'order_dow' AS column_name, CAST(order_dow AS DOUBLE) AS bad_value
  FROM staged_orders WHERE order_dow NOT BETWEEN 0 AND 6
  UNION ALL
  SELECT 'staged_orders', 'order_hour_of_day', CAST(order_hour_of_day AS DOUBLE)
  FROM staged_orders WHERE order_hour_of_day NOT BETWEEN 0 AND 23
  UNION ALL
  SELECT 'staged_orders', 'days_since_prior_order', days_since_prior_order
  FROM staged_orders
  WHERE days_since_prior_order IS NOT NULL
    AND (isnan(days_since_prior_order) OR days_since_prior_order < 0 OR days_since_prior_order > 30)
  UNION ALL
  SELECT 'staged_orders', 'product_count', CAST(product_count AS DOUBLE)
  FROM staged_orders WHERE product_count < 0
  UNION ALL
  SELECT 'staged_order_lines', 'reordered', CAST(reordered AS DOUBLE)
  FROM staged_order_lines WHERE reordered NOT IN (0, 1)
  UNION ALL
  SELECT 'staged_order_lines', 'add_to_cart_order', CAST(add_to_cart_order AS DOUBLE)
  FROM staged_order_lines WHERE add_to_cart_order < 1
)
SELECT table_name, column_name, bad_value, count(*) AS row_count
FROM bad GROUP BY 1, 2, 3
