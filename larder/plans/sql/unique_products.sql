SELECT count(DISTINCT product_name) AS unique_products FROM staged_order_lines
