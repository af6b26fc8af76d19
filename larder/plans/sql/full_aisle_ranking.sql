SELECT row_number() OVER (ORDER BY total_products_ordered DESC, aisle_id ASC, aisle ASC NULLS FIRST, department ASC NULLS FIRST) AS ranking,
       CAST(aisle_id AS INTEGER) AS aisle_id, aisle, department, total_products_ordered, unique_products
FROM (
  SELECT aisle_id, aisle, department, count(*) AS total_products_ordered,
         count(DISTINCT product_id) AS unique_products
  FROM staged_order_lines GROUP BY aisle_id, aisle, department
) AS g
