-- Ten-row sample deviation of the five signals when the frame holds at least five values, else 0.
WITH dd AS (SELECT DISTINCT * FROM deliveries WHERE market_id IS NOT NULL AND created_at IS NOT NULL),
c AS (SELECT delivery_id, market_id, created_at,
        CASE WHEN total_onshift_dashers < 0 THEN 0 ELSE total_onshift_dashers END AS o,
        CASE WHEN total_busy_dashers < 0 THEN 0 ELSE total_busy_dashers END AS b,
        CASE WHEN total_outstanding_orders < 0 THEN 0 ELSE total_outstanding_orders END AS q FROM dd),
r AS (SELECT *, coalesce(CASE WHEN o <> 0 THEN b / o END, 0) AS br, coalesce(CASE WHEN o <> 0 THEN q / o END, 0) AS dr FROM c)
SELECT delivery_id,
  CASE WHEN count(o) OVER w >= 5 THEN stddev_samp(o) OVER w ELSE 0 END AS total_onshift_dashers_roll10_std,
  CASE WHEN count(b) OVER w >= 5 THEN stddev_samp(b) OVER w ELSE 0 END AS total_busy_dashers_roll10_std,
  CASE WHEN count(q) OVER w >= 5 THEN stddev_samp(q) OVER w ELSE 0 END AS total_outstanding_orders_roll10_std,
  CASE WHEN count(br) OVER w >= 5 THEN stddev_samp(br) OVER w ELSE 0 END AS load_busy_ratio_roll10_std,
  CASE WHEN count(dr) OVER w >= 5 THEN stddev_samp(dr) OVER w ELSE 0 END AS load_demand_supply_ratio_roll10_std
FROM r
WINDOW w AS (PARTITION BY market_id ORDER BY created_at, delivery_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
