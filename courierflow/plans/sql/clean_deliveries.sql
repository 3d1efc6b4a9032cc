-- Cleaned deliveries: times present, categories, estimates and telemetry imputed, target within 3 IQR.
WITH dd AS (SELECT DISTINCT * FROM deliveries),
t AS (SELECT * FROM dd WHERE created_at IS NOT NULL AND actual_delivery_time IS NOT NULL),
mc AS (SELECT store_id, market_id AS v, count(*) AS c FROM t WHERE market_id IS NOT NULL GROUP BY 1, 2),
mm AS (SELECT store_id, v FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY c DESC, v) AS rn FROM mc) WHERE rn = 1),
cc AS (SELECT store_id, store_primary_category AS v, count(*) AS c FROM t WHERE store_primary_category IS NOT NULL GROUP BY 1, 2),
cm AS (SELECT store_id, v FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY c DESC, v) AS rn FROM cc) WHERE rn = 1),
a AS (SELECT t.delivery_id, coalesce(t.market_id, mm.v, 'unknown') AS market_id, t.created_at, t.actual_delivery_time,
        t.store_id, coalesce(t.store_primary_category, cm.v, 'unknown') AS store_primary_category,
        coalesce(t.order_protocol, 'unknown') AS order_protocol,
        t.total_items, t.subtotal, t.num_distinct_items, t.min_item_price, t.max_item_price,
        CASE WHEN total_onshift_dashers < 0 THEN 0 ELSE total_onshift_dashers END AS o,
        CASE WHEN total_busy_dashers < 0 THEN 0 ELSE total_busy_dashers END AS b,
        CASE WHEN total_outstanding_orders < 0 THEN 0 ELSE total_outstanding_orders END AS q,
        estimated_order_place_duration AS e1, estimated_store_to_consumer_driving_duration AS e2,
        CASE WHEN total_onshift_dashers IS NULL AND total_busy_dashers IS NULL AND total_outstanding_orders IS NULL
             THEN 1 ELSE 0 END::INTEGER AS telemetry_missing
      FROM t LEFT JOIN mm USING (store_id) LEFT JOIN cm USING (store_id)),
s AS (SELECT store_id, median(o) AS so, median(b) AS sb, median(q) AS sq, median(e1) AS s1, median(e2) AS s2 FROM a GROUP BY 1),
m AS (SELECT market_id, median(o) AS mo, median(b) AS mb, median(q) AS mq, median(e1) AS m1, median(e2) AS m2 FROM a GROUP BY 1),
g AS (SELECT median(o) AS go, median(b) AS gb, median(q) AS gq, median(e1) AS g1, median(e2) AS g2 FROM a),
f AS (SELECT a.delivery_id, a.market_id, a.created_at, a.actual_delivery_time, a.store_id, a.store_primary_category,
        a.order_protocol, a.total_items, a.subtotal, a.num_distinct_items, a.min_item_price, a.max_item_price,
        coalesce(o, so, mo, go)::DOUBLE AS total_onshift_dashers,
        coalesce(b, sb, mb, gb)::DOUBLE AS total_busy_dashers,
        coalesce(q, sq, mq, gq)::DOUBLE AS total_outstanding_orders,
        coalesce(e1, s1, m1, g1)::DOUBLE AS estimated_order_place_duration,
        coalesce(e2, s2, m2, g2)::DOUBLE AS estimated_store_to_consumer_driving_duration,
        a.telemetry_missing,
        date_diff('microsecond', a.created_at, a.actual_delivery_time) / 1e6 AS target_seconds
      FROM a LEFT JOIN s USING (store_id) LEFT JOIN m USING (market_id) CROSS JOIN g),
pos AS (SELECT * FROM f WHERE target_seconds >= 0),
qq AS (SELECT quantile_cont(target_seconds, 0.25) AS p25, quantile_cont(target_seconds, 0.75) AS p75 FROM pos)
SELECT pos.* FROM pos, qq
WHERE target_seconds >= greatest(p25 - 3 * (p75 - p25), 0) AND target_seconds <= p75 + 3 * (p75 - p25)
