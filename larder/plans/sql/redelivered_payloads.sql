SELECT batch_id, count(*) AS row_count, count(DISTINCT landed_at) AS landing_count,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       min(payload) = max(payload) AS same_payload
FROM order_payloads GROUP BY batch_id HAVING count(*) > 1
