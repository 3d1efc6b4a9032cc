-- UTC order and delivery times as US/Pacific wall-clock times.
SELECT DISTINCT delivery_id,
  (created_at AT TIME ZONE 'UTC') AT TIME ZONE 'US/Pacific' AS created_local,
  (actual_delivery_time AT TIME ZONE 'UTC') AT TIME ZONE 'US/Pacific' AS delivered_local
FROM deliveries
