-- lag5 / (lag30 + 1) of outstanding orders and busy couriers; lag L = latest row in [t - 2L, t - L].
WITH dd AS (SELECT DISTINCT * FROM deliveries WHERE market_id IS NOT NULL AND created_at IS NOT NULL),
c AS (SELECT delivery_id, market_id, created_at,
        CASE WHEN total_busy_dashers < 0 THEN 0 ELSE total_busy_dashers END AS b,
        CASE WHEN total_outstanding_orders < 0 THEN 0 ELSE total_outstanding_orders END AS q FROM dd),
m5 AS (SELECT x.delivery_id, arg_max(y.delivery_id, (y.created_at, y.delivery_id)) AS lag_id
       FROM c AS x JOIN c AS y ON y.market_id = x.market_id
        AND y.created_at BETWEEN x.created_at - INTERVAL 10 MINUTE AND x.created_at - INTERVAL 5 MINUTE GROUP BY 1),
m30 AS (SELECT x.delivery_id, arg_max(y.delivery_id, (y.created_at, y.delivery_id)) AS lag_id
        FROM c AS x JOIN c AS y ON y.market_id = x.market_id
         AND y.created_at BETWEEN x.created_at - INTERVAL 60 MINUTE AND x.created_at - INTERVAL 30 MINUTE GROUP BY 1),
j AS (SELECT x.delivery_id, coalesce(y5.q, 0) AS q5, coalesce(y5.b, 0) AS b5, coalesce(y30.q, 0) AS q30,
             coalesce(y30.b, 0) AS b30
      FROM c AS x LEFT JOIN m5 ON m5.delivery_id = x.delivery_id LEFT JOIN c AS y5 ON y5.delivery_id = m5.lag_id
      LEFT JOIN m30 ON m30.delivery_id = x.delivery_id LEFT JOIN c AS y30 ON y30.delivery_id = m30.lag_id)
SELECT delivery_id, q5 / (q30 + 1) AS market_velocity_orders, b5 / (b30 + 1) AS market_velocity_busy FROM j
