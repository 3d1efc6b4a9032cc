-- Calendar features of the US/Pacific order time.
WITH dd AS (SELECT DISTINCT delivery_id, created_at FROM deliveries),
l AS (SELECT delivery_id, (created_at AT TIME ZONE 'UTC') AT TIME ZONE 'US/Pacific' AS t FROM dd)
SELECT delivery_id,
  hour(t)::INTEGER AS time_hour,
  (isodow(t) - 1)::INTEGER AS time_day_of_week,
  month(t)::INTEGER AS time_month,
  CASE WHEN isodow(t) - 1 IN (5, 6) THEN 1 ELSE 0 END::INTEGER AS time_is_weekend,
  CASE WHEN hour(t) IN (16, 17, 18) THEN 1 ELSE 0 END::INTEGER AS time_is_rush_hour,
  (hour(t) * 60 + minute(t))::INTEGER AS time_minute_of_day,
  ((hour(t) * 60 + minute(t)) // 30)::INTEGER AS time_bucket_48
FROM l
