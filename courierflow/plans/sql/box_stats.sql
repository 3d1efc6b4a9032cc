-- Quartiles, IQR, whiskers at the furthest durations within 1.5 IQR, and outliers per market.
WITH dd AS (SELECT DISTINCT * FROM deliveries WHERE market_id IS NOT NULL),
d AS (SELECT market_id, date_diff('microsecond', created_at, actual_delivery_time) / 1e6 AS x FROM dd),
p AS (SELECT * FROM d WHERE x >= 0),
q AS (SELECT market_id, count(*) AS n, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS p75 FROM p GROUP BY 1),
w AS (SELECT p.market_id, min(x) FILTER (WHERE x >= p25 - 1.5 * (p75 - p25)) AS whisker_low,
             max(x) FILTER (WHERE x <= p75 + 1.5 * (p75 - p25)) AS whisker_high
      FROM p JOIN q USING (market_id) GROUP BY 1),
o AS (SELECT p.market_id, count_if(x < whisker_low OR x > whisker_high) AS n_outliers FROM p JOIN w USING (market_id) GROUP BY 1)
SELECT market_id, n, p25, median, p75, p75 - p25 AS iqr, whisker_low, whisker_high, n_outliers::BIGINT AS n_outliers
FROM q JOIN w USING (market_id) JOIN o USING (market_id)
