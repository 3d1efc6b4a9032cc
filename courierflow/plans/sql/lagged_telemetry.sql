-- Telemetry of the same market and time's row with the largest id (all three lags equal), zero-filled.
WITH dd AS (SELECT DISTINCT * FROM deliveries WHERE market_id IS NOT NULL AND created_at IS NOT NULL),
c AS (SELECT delivery_id, market_id, created_at,
        CASE WHEN total_onshift_dashers < 0 THEN 0 ELSE total_onshift_dashers END AS o,
        CASE WHEN total_busy_dashers < 0 THEN 0 ELSE total_busy_dashers END AS b,
        CASE WHEN total_outstanding_orders < 0 THEN 0 ELSE total_outstanding_orders END AS q FROM dd),
r AS (SELECT *, coalesce(CASE WHEN o <> 0 THEN b / o END, 0) AS br, coalesce(CASE WHEN o <> 0 THEN q / o END, 0) AS dr FROM c),
l AS (SELECT market_id, created_at, arg_max(o, delivery_id) AS lo, arg_max(b, delivery_id) AS lb, arg_max(q, delivery_id) AS lq,
             arg_max(br, delivery_id) AS lbr, arg_max(dr, delivery_id) AS ldr, max(delivery_id) AS mid
      FROM r GROUP BY 1, 2),
p AS (SELECT r2.market_id, r2.created_at, r2.o AS lo, r2.b AS lb, r2.q AS lq, r2.br AS lbr, r2.dr AS ldr
      FROM r AS r2 JOIN l ON r2.market_id = l.market_id AND r2.created_at = l.created_at AND r2.delivery_id = l.mid)
SELECT r.delivery_id,
  coalesce(p.lo, 0) AS total_onshift_dashers_lag_5min, coalesce(p.lo, 0) AS total_onshift_dashers_lag_15min,
  coalesce(p.lo, 0) AS total_onshift_dashers_lag_30min,
  coalesce(p.lb, 0) AS total_busy_dashers_lag_5min, coalesce(p.lb, 0) AS total_busy_dashers_lag_15min,
  coalesce(p.lb, 0) AS total_busy_dashers_lag_30min,
  coalesce(p.lq, 0) AS total_outstanding_orders_lag_5min, coalesce(p.lq, 0) AS total_outstanding_orders_lag_15min,
  coalesce(p.lq, 0) AS total_outstanding_orders_lag_30min,
  coalesce(p.lbr, 0) AS load_busy_ratio_lag_5min, coalesce(p.lbr, 0) AS load_busy_ratio_lag_15min,
  coalesce(p.lbr, 0) AS load_busy_ratio_lag_30min,
  coalesce(p.ldr, 0) AS load_demand_supply_ratio_lag_5min, coalesce(p.ldr, 0) AS load_demand_supply_ratio_lag_15min,
  coalesce(p.ldr, 0) AS load_demand_supply_ratio_lag_30min
FROM r JOIN p ON r.market_id = p.market_id AND r.created_at = p.created_at
