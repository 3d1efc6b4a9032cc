-- Duration in seconds between the UTC order and delivery times, non-negative rows only.
WITH dd AS (SELECT DISTINCT * FROM deliveries),
t AS (SELECT delivery_id, date_diff('microsecond', created_at, actual_delivery_time) / 1e6 AS target_seconds FROM dd)
SELECT * FROM t WHERE target_seconds >= 0
