SELECT CAST(product_count AS INTEGER) AS basket_size, count(*) AS order_count
FROM staged_orders GROUP BY product_count ORDER BY basket_size
