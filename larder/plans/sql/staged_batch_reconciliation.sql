WITH declared AS (
  SELECT regexp_extract(source_file, '^[^/]*/(.*)/[^/]*$', 1) AS folder,
         CAST(strptime(regexp_extract(source_file, '(\d{8}_\d{6})', 1), '%Y%m%d_%H%M%S') AS TIMESTAMP) AS batch_time,
         order_id, count(*) AS n, sum(product_count) AS expected
  FROM staged_orders GROUP BY ALL
), found AS (
  SELECT regexp_extract(source_file, '^[^/]*/(.*)/[^/]*$', 1) AS folder,
         CAST(strptime(regexp_extract(source_file, '(\d{8}_\d{6})', 1), '%Y%m%d_%H%M%S') AS TIMESTAMP) AS batch_time,
         order_id, count(*) AS lines
  FROM staged_order_lines GROUP BY ALL
)
SELECT folder, batch_time,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS order_rows,
       CAST(coalesce(sum(expected), 0) AS BIGINT) AS expected_lines,
       CAST(coalesce(sum(lines), 0) AS BIGINT) AS line_rows,
       count(*) FILTER (WHERE n > 0 AND coalesce(lines, 0) <> expected) AS mismatched_orders,
       count(*) FILTER (WHERE n IS NULL) AS orphan_orders
FROM declared FULL JOIN found USING (folder, batch_time, order_id)
GROUP BY folder, batch_time
