SELECT CASE reordered WHEN 1 THEN 'Reorder' WHEN 0 THEN 'New Order' END AS order_type,
       count(*) AS count
FROM staged_order_lines GROUP BY reordered ORDER BY count DESC
