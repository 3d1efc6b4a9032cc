-- Market and cuisine filled from the store's most frequent value (smallest on ties), else 'unknown'.
WITH dd AS (SELECT DISTINCT * FROM deliveries),
mc AS (SELECT store_id, market_id AS v, count(*) AS c FROM dd WHERE market_id IS NOT NULL GROUP BY 1, 2),
mm AS (SELECT store_id, v FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY c DESC, v) AS rn FROM mc) WHERE rn = 1),
cc AS (SELECT store_id, store_primary_category AS v, count(*) AS c FROM dd WHERE store_primary_category IS NOT NULL GROUP BY 1, 2),
cm AS (SELECT store_id, v FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY c DESC, v) AS rn FROM cc) WHERE rn = 1)
SELECT dd.delivery_id,
  coalesce(dd.market_id, mm.v, 'unknown') AS market_id,
  coalesce(dd.store_primary_category, cm.v, 'unknown') AS store_primary_category
FROM dd LEFT JOIN mm USING (store_id) LEFT JOIN cm USING (store_id)
