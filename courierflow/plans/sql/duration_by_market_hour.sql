-- Count, mean and median duration per market and US/Pacific hour of cleaned deliveries.
WITH dd AS (SELECT DISTINCT * FROM deliveries),
t AS (SELECT * FROM dd WHERE created_at IS NOT NULL AND actual_delivery_time IS NOT NULL),
mc AS (SELECT store_id, market_id, count(*) AS c FROM t WHERE market_id IS NOT NULL GROUP BY 1, 2),
mm AS (SELECT store_id, market_id AS mode_market
       FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY c DESC, market_id) AS rn FROM mc)
       WHERE rn = 1),
f AS (SELECT t.delivery_id, coalesce(t.market_id, mm.mode_market, 'unknown') AS market_id, t.created_at,
             date_diff('microsecond', t.created_at, t.actual_delivery_time) / 1e6 AS d
      FROM t LEFT JOIN mm USING (store_id)),
pos AS (SELECT * FROM f WHERE d >= 0),
q AS (SELECT quantile_cont(d, 0.25) AS p25, quantile_cont(d, 0.75) AS p75 FROM pos),
k AS (SELECT pos.* FROM pos, q
      WHERE d >= greatest(p25 - 3 * (p75 - p25), 0) AND d <= p75 + 3 * (p75 - p25))
SELECT market_id,
       CAST(hour((created_at AT TIME ZONE 'UTC') AT TIME ZONE 'US/Pacific') AS INTEGER) AS hour,
       count(*) AS n, avg(d) AS mean_seconds, median(d) AS median_seconds
FROM k GROUP BY 1, 2
