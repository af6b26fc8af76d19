SELECT CASE WHEN order_number BETWEEN 1 AND 1 THEN 'first order'
            WHEN order_number BETWEEN 2 AND 5 THEN '2-5'
            WHEN order_number BETWEEN 6 AND 20 THEN '6-20'
            WHEN order_number >= 21 THEN 'over 20' END AS tenure,
       count(*) AS order_count,
       CAST((200 * CAST(sum(product_count) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_basket_size
FROM staged_orders GROUP BY 1 ORDER BY min(order_number) NULLS FIRST
