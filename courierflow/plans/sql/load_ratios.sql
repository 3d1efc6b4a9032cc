-- Load ratios of clipped counters; 0 when the divisor is 0 or a side is NULL.
WITH dd AS (SELECT DISTINCT * FROM deliveries),
c AS (SELECT delivery_id,
        CASE WHEN total_onshift_dashers < 0 THEN 0 ELSE total_onshift_dashers END AS o,
        CASE WHEN total_busy_dashers < 0 THEN 0 ELSE total_busy_dashers END AS b,
        CASE WHEN total_outstanding_orders < 0 THEN 0 ELSE total_outstanding_orders END AS q FROM dd)
SELECT delivery_id,
  coalesce(CASE WHEN o <> 0 THEN b / o END, 0) AS load_busy_ratio,
  coalesce(CASE WHEN o <> 0 THEN q / o END, 0) AS load_demand_supply_ratio,
  coalesce(CASE WHEN b <> 0 THEN q / b END, 0) AS load_orders_per_busy_dasher
FROM c
