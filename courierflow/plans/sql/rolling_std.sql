-- Trailing ten-order sample deviation of clipped outstanding orders and busy couriers; 0 below two values.
WITH dd AS (SELECT DISTINCT * FROM deliveries WHERE market_id IS NOT NULL AND created_at IS NOT NULL),
c AS (SELECT delivery_id, market_id, created_at,
        CASE WHEN total_busy_dashers < 0 THEN 0 ELSE total_busy_dashers END AS b,
        CASE WHEN total_outstanding_orders < 0 THEN 0 ELSE total_outstanding_orders END AS q FROM dd)
SELECT delivery_id, coalesce(stddev_samp(q) OVER w, 0) AS load_roll_outstanding_std,
       coalesce(stddev_samp(b) OVER w, 0) AS load_roll_busy_std
FROM c
WINDOW w AS (PARTITION BY market_id ORDER BY created_at, delivery_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
