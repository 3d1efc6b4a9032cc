-- Sine and cosine of the US/Pacific hour and weekday (Monday 0) of the order.
WITH dd AS (SELECT DISTINCT delivery_id, created_at FROM deliveries),
l AS (SELECT delivery_id, (created_at AT TIME ZONE 'UTC') AT TIME ZONE 'US/Pacific' AS t FROM dd)
SELECT delivery_id,
  sin(2 * pi() * hour(t) / 24) AS time_hour_sin, cos(2 * pi() * hour(t) / 24) AS time_hour_cos,
  sin(2 * pi() * (isodow(t) - 1) / 7) AS time_dow_sin, cos(2 * pi() * (isodow(t) - 1) / 7) AS time_dow_cos
FROM l
