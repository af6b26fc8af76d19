SELECT CASE WHEN isnan(days_since_prior_order) OR isinf(days_since_prior_order) THEN NULL
            ELSE days_since_prior_order END AS days_since_prior_order,
       count(*) AS order_count
FROM staged_orders GROUP BY 1 ORDER BY 1 NULLS FIRST
