-- Trailing ten-order means per market (order: created_at, delivery_id) of clipped counters and ratios.
WITH dd AS (SELECT DISTINCT * FROM deliveries WHERE market_id IS NOT NULL AND created_at IS NOT NULL),
c AS (SELECT delivery_id, market_id, created_at,
        CASE WHEN total_onshift_dashers < 0 THEN 0 ELSE total_onshift_dashers END AS o,
        CASE WHEN total_busy_dashers < 0 THEN 0 ELSE total_busy_dashers END AS b,
        CASE WHEN total_outstanding_orders < 0 THEN 0 ELSE total_outstanding_orders END AS q FROM dd),
r AS (SELECT *, coalesce(CASE WHEN o <> 0 THEN b / o END, 0) AS br, coalesce(CASE WHEN o <> 0 THEN q / o END, 0) AS dr FROM c)
SELECT delivery_id,
  avg(q) OVER w AS load_roll_outstanding_mean, avg(o) OVER w AS load_roll_onshift_mean,
  avg(b) OVER w AS load_roll_busy_mean, avg(br) OVER w AS load_roll_busy_ratio_mean,
  avg(dr) OVER w AS load_roll_demand_supply_mean
FROM r
WINDOW w AS (PARTITION BY market_id ORDER BY created_at, delivery_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
