SELECT CAST(round(CAST(CAST(sum(reordered) * 100.0::DOUBLE / count(*) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS reorder_rate_pct FROM staged_order_lines
