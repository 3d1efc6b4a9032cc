-- Each delivery's corrected fields from its latest non-NULL update (updated_at, then update_id), and its update count.
WITH dd AS (SELECT DISTINCT * FROM deliveries),
u AS (SELECT DISTINCT * FROM delivery_updates WHERE delivery_id IN (SELECT delivery_id FROM dd)),
a AS (SELECT delivery_id, arg_max(actual_delivery_time, (updated_at, update_id)) FILTER (WHERE actual_delivery_time IS NOT NULL) AS adt,
             arg_max(store_primary_category, (updated_at, update_id)) FILTER (WHERE store_primary_category IS NOT NULL) AS cat,
             count(DISTINCT update_id) AS n FROM u GROUP BY 1)
SELECT dd.delivery_id, dd.market_id, dd.created_at, dd.store_id,
  coalesce(a.adt, dd.actual_delivery_time) AS actual_delivery_time,
  coalesce(a.cat, dd.store_primary_category) AS store_primary_category,
  coalesce(a.n, 0)::BIGINT AS n_updates
FROM dd LEFT JOIN a USING (delivery_id)
