-- Stress = busy ratio x demand-supply; volatility = busy std / (busy mean + 1) over ten rows; pressure.
WITH dd AS (SELECT DISTINCT * FROM deliveries WHERE market_id IS NOT NULL AND created_at IS NOT NULL),
c AS (SELECT delivery_id, market_id, created_at,
        CASE WHEN total_onshift_dashers < 0 THEN 0 ELSE total_onshift_dashers END AS o,
        CASE WHEN total_busy_dashers < 0 THEN 0 ELSE total_busy_dashers END AS b,
        CASE WHEN total_outstanding_orders < 0 THEN 0 ELSE total_outstanding_orders END AS q FROM dd),
r AS (SELECT *, coalesce(CASE WHEN o <> 0 THEN b / o END, 0) AS br, coalesce(CASE WHEN o <> 0 THEN q / o END, 0) AS dr,
        avg(b) OVER w AS m, coalesce(stddev_samp(b) OVER w, 0) AS s
      FROM c WINDOW w AS (PARTITION BY market_id ORDER BY created_at, delivery_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT delivery_id, coalesce(br * dr, 0) AS load_supply_stress_index,
       coalesce(s / (m + 1), 0) AS load_utilization_volatility,
       coalesce(q * coalesce(s / (m + 1), 0), 0) AS load_pressure_index
FROM r
