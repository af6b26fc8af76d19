WITH per_file AS (
  SELECT order_id, source_file, count(*) AS rows_in_file
  FROM staged_orders GROUP BY order_id, source_file
)
SELECT order_id, CAST(sum(rows_in_file) AS BIGINT) AS row_count, count(source_file) AS file_count,
       max(rows_in_file) > 1 AS repeated_in_file
FROM per_file GROUP BY order_id HAVING sum(rows_in_file) > 1
