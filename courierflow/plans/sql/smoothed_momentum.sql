-- Row-to-row change of clipped counters per market (0 first / NULL), averaged over three rows.
WITH dd AS (SELECT DISTINCT * FROM deliveries WHERE market_id IS NOT NULL AND created_at IS NOT NULL),
c AS (SELECT delivery_id, market_id, created_at,
        CASE WHEN total_onshift_dashers < 0 THEN 0 ELSE total_onshift_dashers END AS o,
        CASE WHEN total_busy_dashers < 0 THEN 0 ELSE total_busy_dashers END AS b,
        CASE WHEN total_outstanding_orders < 0 THEN 0 ELSE total_outstanding_orders END AS q FROM dd),
d AS (SELECT *, coalesce(q - lag(q) OVER w, 0) AS dq, coalesce(o - lag(o) OVER w, 0) AS dox,
             coalesce(b - lag(b) OVER w, 0) AS db
      FROM c WINDOW w AS (PARTITION BY market_id ORDER BY created_at, delivery_id))
SELECT delivery_id, avg(dq) OVER s AS load_demand_momentum, avg(dox) OVER s AS load_supply_momentum,
       avg(db) OVER s AS load_busy_momentum
FROM d WINDOW s AS (PARTITION BY market_id ORDER BY created_at, delivery_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
