WITH landings AS (
  SELECT DISTINCT batch_id, fetched_at, landed_at FROM order_payloads
)
SELECT batch_id, fetched_at, landed_at,
       CAST(floor(date_diff('microsecond', fetched_at, landed_at) / 1000000) AS BIGINT) AS delay_seconds
FROM landings
WHERE date_diff('microsecond', fetched_at, landed_at) > 1800 * 1000000
