SELECT count(*) AS total_products_ordered FROM staged_order_lines
