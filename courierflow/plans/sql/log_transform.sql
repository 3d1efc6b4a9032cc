-- ln(1 + x) of the duration in seconds and of outstanding orders; NULL for x <= -1.
WITH dd AS (SELECT DISTINCT * FROM deliveries),
c AS (SELECT delivery_id, date_diff('microsecond', created_at, actual_delivery_time) / 1e6 AS d,
             total_outstanding_orders AS q FROM dd)
SELECT delivery_id, CASE WHEN d > -1 THEN ln(1 + d) END AS log_duration,
       CASE WHEN q > -1 THEN ln(1 + q) END AS log_outstanding
FROM c
