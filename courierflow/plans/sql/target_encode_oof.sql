-- Out-of-fold means of the other folds' targets for training deliveries; fallback to the training mean.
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
f AS (SELECT l.*, (('0x' || substr(md5('42:' || delivery_id::VARCHAR), 1, 8))::BIGINT % 5) AS fold FROM l),
s AS (SELECT feature, value, fold, count(*) AS nf, sum(y) AS sf FROM f WHERE value IS NOT NULL GROUP BY 1, 2, 3),
tot AS (SELECT feature, value, sum(nf) AS n, sum(sf) AS s FROM s GROUP BY 1, 2),
e AS (SELECT f.delivery_id, f.feature,
        coalesce(CASE WHEN tot.n - s.nf > 0 THEN (tot.s - s.sf) / (tot.n - s.nf) END, g.g) AS enc
      FROM f CROSS JOIN g LEFT JOIN s ON s.feature = f.feature AND s.value = f.value AND s.fold = f.fold
      LEFT JOIN tot ON tot.feature = f.feature AND tot.value = f.value)
SELECT delivery_id,
  max(enc) FILTER (WHERE feature = 'store_primary_category') AS store_primary_category_encoded,
  max(enc) FILTER (WHERE feature = 'store_id') AS store_id_encoded,
  max(enc) FILTER (WHERE feature = 'market_id') AS market_id_encoded,
  max(enc) FILTER (WHERE feature = 'order_protocol') AS order_protocol_encoded
FROM e GROUP BY delivery_id
