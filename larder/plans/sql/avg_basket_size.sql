SELECT CASE WHEN count(*) > 0 THEN CAST((200 * CAST(sum(product_count) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS avg_basket_size FROM staged_orders
