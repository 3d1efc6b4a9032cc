-- Negative prices and counters raised to zero; NULL stays NULL.
WITH dd AS (SELECT DISTINCT * FROM deliveries)
SELECT delivery_id,
  CASE WHEN min_item_price < 0 THEN 0 ELSE min_item_price END::INTEGER AS min_item_price,
  CASE WHEN max_item_price < 0 THEN 0 ELSE max_item_price END::INTEGER AS max_item_price,
  CASE WHEN subtotal < 0 THEN 0 ELSE subtotal END::INTEGER AS subtotal,
  CASE WHEN total_onshift_dashers < 0 THEN 0 ELSE total_onshift_dashers END::DOUBLE AS total_onshift_dashers,
  CASE WHEN total_busy_dashers < 0 THEN 0 ELSE total_busy_dashers END::DOUBLE AS total_busy_dashers,
  CASE WHEN total_outstanding_orders < 0 THEN 0 ELSE total_outstanding_orders END::DOUBLE AS total_outstanding_orders
FROM dd
