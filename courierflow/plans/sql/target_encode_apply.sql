-- Later deliveries encoded with the training-period fit; unseen or NULL values get the global mean.
WITH dd AS (SELECT DISTINCT * FROM deliveries),
y AS (SELECT *, date_diff('microsecond', created_at, actual_delivery_time) / 1e6 AS y FROM dd),
r AS (SELECT * FROM y WHERE y >= 0),
c AS (SELECT quantile_cont(epoch_us(created_at)::DOUBLE, 0.70) AS c1 FROM r),
t AS (SELECT r.* FROM r, c WHERE epoch_us(created_at) < c1),
g AS (SELECT avg(y) AS g FROM t),
l AS (SELECT delivery_id, 'store_primary_category' AS feature, store_primary_category AS value, y FROM t
  UNION ALL SELECT delivery_id, 'store_id' AS feature, store_id AS value, y FROM t
  UNION ALL SELECT delivery_id, 'market_id' AS feature, market_id AS value, y FROM t
  UNION ALL SELECT delivery_id, 'order_protocol' AS feature, order_protocol AS value, y FROM t),
m AS (SELECT feature, value, count(*) AS n, (sum(y) + 10 * g) / (count(*) + 10) AS encoded, g AS global_mean
      FROM l, g WHERE value IS NOT NULL GROUP BY feature, value, g)
, o AS (SELECT r.* FROM r, c WHERE epoch_us(created_at) >= c1)
SELECT o.delivery_id,
  coalesce((SELECT encoded FROM m WHERE feature = 'store_primary_category' AND value = o.store_primary_category), (SELECT g FROM g)) AS store_primary_category_encoded,
  coalesce((SELECT encoded FROM m WHERE feature = 'store_id' AND value = o.store_id), (SELECT g FROM g)) AS store_id_encoded,
  coalesce((SELECT encoded FROM m WHERE feature = 'market_id' AND value = o.market_id), (SELECT g FROM g)) AS market_id_encoded,
  coalesce((SELECT encoded FROM m WHERE feature = 'order_protocol' AND value = o.order_protocol), (SELECT g FROM g)) AS order_protocol_encoded
FROM o
