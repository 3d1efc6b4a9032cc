-- Fifty equal-width bins of duration over [min, max]; the maximum falls in the last bin.
WITH dd AS (SELECT DISTINCT * FROM deliveries),
d AS (SELECT date_diff('microsecond', created_at, actual_delivery_time) / 1e6 AS x FROM dd),
p AS (SELECT x FROM d WHERE x >= 0),
r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50 AS w FROM p),
b AS (SELECT CASE WHEN w > 0 THEN least(floor((x - lo) / w), 49) ELSE 0 END::INTEGER AS bin, count(*) AS n
      FROM p, r GROUP BY 1),
g AS (SELECT range::INTEGER AS bin FROM range(50))
SELECT g.bin, lo + g.bin * w AS bin_lower, lo + (g.bin + 1) * w AS bin_upper, coalesce(b.n, 0)::BIGINT AS n
FROM g CROSS JOIN r LEFT JOIN b USING (bin)
