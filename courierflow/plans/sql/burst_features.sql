-- Fifteen-minute changes against the market's latest row in [t - 30 min, t - 15 min] (ties: largest id).
WITH dd AS (SELECT DISTINCT * FROM deliveries WHERE market_id IS NOT NULL AND created_at IS NOT NULL),
c AS (SELECT delivery_id, market_id, created_at,
        CASE WHEN total_onshift_dashers < 0 THEN 0 ELSE total_onshift_dashers END AS o,
        CASE WHEN total_busy_dashers < 0 THEN 0 ELSE total_busy_dashers END AS b,
        CASE WHEN total_outstanding_orders < 0 THEN 0 ELSE total_outstanding_orders END AS q FROM dd),
m AS (SELECT x.delivery_id, arg_max(y.delivery_id, (y.created_at, y.delivery_id)) AS lag_id
      FROM c AS x JOIN c AS y ON y.market_id = x.market_id
       AND y.created_at BETWEEN x.created_at - INTERVAL 30 MINUTE AND x.created_at - INTERVAL 15 MINUTE
      GROUP BY 1),
j AS (SELECT x.delivery_id, x.q - y.q AS spike, x.o - y.o AS dropv, x.b - y.b AS growth
      FROM c AS x LEFT JOIN m USING (delivery_id) LEFT JOIN c AS y ON y.delivery_id = m.lag_id)
SELECT delivery_id, coalesce(spike, 0) AS demand_spike_15m, coalesce(dropv, 0) AS supply_drop_15m,
       coalesce(growth, 0) AS busy_growth_15m,
       coalesce(CASE WHEN spike - dropv > 0 THEN spike - dropv ELSE 0 END, 0) AS burst_index
FROM j
