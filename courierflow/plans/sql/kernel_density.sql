-- Gaussian density of ln(1 + duration) on 200 points from min - 3h to max + 3h, h = s * n^(-1/5).
WITH dd AS (SELECT DISTINCT * FROM deliveries),
d AS (SELECT date_diff('microsecond', created_at, actual_delivery_time) / 1e6 AS y FROM dd),
x AS (SELECT ln(1 + y) AS x FROM d WHERE y >= 0),
s AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM x),
g AS (SELECT range::INTEGER AS point,
             CASE WHEN range = 199 THEN hi + 3 * h ELSE (lo - 3 * h) + ((hi + 3 * h) - (lo - 3 * h)) * range / 199 END AS gx
      FROM range(200), s)
SELECT point, gx AS x, sum(exp(-pow((gx - x.x) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM g, x, s GROUP BY point, gx, n, h
