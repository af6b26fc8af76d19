SELECT product_id, count(DISTINCT product_name) AS name_count, count(*) AS line_count,
       CAST(count(*) - count(product_name) AS BIGINT) AS null_name_lines
FROM staged_order_lines GROUP BY product_id HAVING count(DISTINCT product_name) >= 2
