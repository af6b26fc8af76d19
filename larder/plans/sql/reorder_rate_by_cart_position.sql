SELECT CAST(add_to_cart_order AS INTEGER) AS add_to_cart_order, count(*) AS line_count,
       CAST(sum(reordered) AS BIGINT) AS reorder_count,
       CAST(round(CAST(CAST(sum(reordered)::DOUBLE / count(*) * 100 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS reorder_rate
FROM staged_order_lines GROUP BY add_to_cart_order ORDER BY add_to_cart_order
