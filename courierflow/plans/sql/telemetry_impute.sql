-- All-missing flag; counters clipped at 0 and filled by store, (filled) market and global medians.
WITH dd AS (SELECT DISTINCT * FROM deliveries),
mc AS (SELECT store_id, market_id AS v, count(*) AS c FROM dd WHERE market_id IS NOT NULL GROUP BY 1, 2),
mm AS (SELECT store_id, v FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY c DESC, v) AS rn FROM mc) WHERE rn = 1),
x AS (SELECT dd.delivery_id, dd.store_id, coalesce(dd.market_id, mm.v, 'unknown') AS market_id,
        CASE WHEN total_onshift_dashers IS NULL AND total_busy_dashers IS NULL AND total_outstanding_orders IS NULL
             THEN 1 ELSE 0 END::INTEGER AS telemetry_missing,
        CASE WHEN total_onshift_dashers < 0 THEN 0 ELSE total_onshift_dashers END AS o,
        CASE WHEN total_busy_dashers < 0 THEN 0 ELSE total_busy_dashers END AS b,
        CASE WHEN total_outstanding_orders < 0 THEN 0 ELSE total_outstanding_orders END AS q
      FROM dd LEFT JOIN mm USING (store_id)),
s AS (SELECT store_id, median(o) AS so, median(b) AS sb, median(q) AS sq FROM x GROUP BY 1),
m AS (SELECT market_id, median(o) AS mo, median(b) AS mb, median(q) AS mq FROM x GROUP BY 1),
g AS (SELECT median(o) AS go, median(b) AS gb, median(q) AS gq FROM x)
SELECT x.delivery_id, x.telemetry_missing,
  coalesce(o, so, mo, go)::DOUBLE AS total_onshift_dashers,
  coalesce(b, sb, mb, gb)::DOUBLE AS total_busy_dashers,
  coalesce(q, sq, mq, gq)::DOUBLE AS total_outstanding_orders
FROM x LEFT JOIN s USING (store_id) LEFT JOIN m USING (market_id) CROSS JOIN g
