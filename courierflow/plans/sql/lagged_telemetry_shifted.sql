-- Lag features with true time lags: the market's latest row (ties: largest id) in [t - 2L, t - L], zero-filled.
WITH dd AS (SELECT DISTINCT * FROM deliveries WHERE market_id IS NOT NULL AND created_at IS NOT NULL),
c AS (SELECT delivery_id, market_id, created_at,
        CASE WHEN total_onshift_dashers < 0 THEN 0 ELSE total_onshift_dashers END AS o,
        CASE WHEN total_busy_dashers < 0 THEN 0 ELSE total_busy_dashers END AS b,
        CASE WHEN total_outstanding_orders < 0 THEN 0 ELSE total_outstanding_orders END AS q FROM dd),
r AS (SELECT *, coalesce(CASE WHEN o <> 0 THEN b / o END, 0) AS br, coalesce(CASE WHEN o <> 0 THEN q / o END, 0) AS dr FROM c),
m5 AS (SELECT x.delivery_id, arg_max(y.delivery_id, (y.created_at, y.delivery_id)) AS lag_id
        FROM r AS x JOIN r AS y ON y.market_id = x.market_id
         AND y.created_at BETWEEN x.created_at - INTERVAL 10 MINUTE AND x.created_at - INTERVAL 5 MINUTE GROUP BY 1),
m15 AS (SELECT x.delivery_id, arg_max(y.delivery_id, (y.created_at, y.delivery_id)) AS lag_id
        FROM r AS x JOIN r AS y ON y.market_id = x.market_id
         AND y.created_at BETWEEN x.created_at - INTERVAL 30 MINUTE AND x.created_at - INTERVAL 15 MINUTE GROUP BY 1),
m30 AS (SELECT x.delivery_id, arg_max(y.delivery_id, (y.created_at, y.delivery_id)) AS lag_id
        FROM r AS x JOIN r AS y ON y.market_id = x.market_id
         AND y.created_at BETWEEN x.created_at - INTERVAL 60 MINUTE AND x.created_at - INTERVAL 30 MINUTE GROUP BY 1)
SELECT x.delivery_id,
  coalesce(y5.o, 0) AS total_onshift_dashers_lag_5min,
  coalesce(y15.o, 0) AS total_onshift_dashers_lag_15min,
  coalesce(y30.o, 0) AS total_onshift_dashers_lag_30min,
  coalesce(y5.b, 0) AS total_busy_dashers_lag_5min,
  coalesce(y15.b, 0) AS total_busy_dashers_lag_15min,
  coalesce(y30.b, 0) AS total_busy_dashers_lag_30min,
  coalesce(y5.q, 0) AS total_outstanding_orders_lag_5min,
  coalesce(y15.q, 0) AS total_outstanding_orders_lag_15min,
  coalesce(y30.q, 0) AS total_outstanding_orders_lag_30min,
  coalesce(y5.br, 0) AS load_busy_ratio_lag_5min,
  coalesce(y15.br, 0) AS load_busy_ratio_lag_15min,
  coalesce(y30.br, 0) AS load_busy_ratio_lag_30min,
  coalesce(y5.dr, 0) AS load_demand_supply_ratio_lag_5min,
  coalesce(y15.dr, 0) AS load_demand_supply_ratio_lag_15min,
  coalesce(y30.dr, 0) AS load_demand_supply_ratio_lag_30min
FROM r AS x
LEFT JOIN m5 ON m5.delivery_id = x.delivery_id LEFT JOIN r AS y5 ON y5.delivery_id = m5.lag_id
LEFT JOIN m15 ON m15.delivery_id = x.delivery_id LEFT JOIN r AS y15 ON y15.delivery_id = m15.lag_id
LEFT JOIN m30 ON m30.delivery_id = x.delivery_id LEFT JOIN r AS y30 ON y30.delivery_id = m30.lag_id
