WITH per_order AS (
  SELECT DISTINCT order_id, user_id,
         CASE WHEN isnan(days_since_prior_order) OR isinf(days_since_prior_order) THEN NULL
              ELSE days_since_prior_order END AS gap
  FROM staged_orders
), order_lines AS (
  SELECT order_id, count(*) AS lines, sum(CASE WHEN reordered = 1 THEN 1 ELSE 0 END) AS reorders
  FROM staged_order_lines GROUP BY order_id
)
SELECT o.user_id, count(DISTINCT o.order_id) AS order_count, median(o.gap) AS median_days_between,
       CAST(coalesce(sum(l.lines), 0) AS BIGINT) AS line_count,
       CAST(round(CAST(CAST(sum(l.reorders) * 100.0::DOUBLE / sum(l.lines) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS reorder_share_pct
FROM per_order o LEFT JOIN order_lines l ON o.order_id = l.order_id
GROUP BY o.user_id
