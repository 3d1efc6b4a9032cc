-- Estimates filled from the store median, else the market median, else the global median.
WITH dd AS (SELECT DISTINCT * FROM deliveries),
s AS (SELECT store_id, median(estimated_order_place_duration) AS s1,
             median(estimated_store_to_consumer_driving_duration) AS s2 FROM dd GROUP BY 1),
m AS (SELECT market_id, median(estimated_order_place_duration) AS m1,
             median(estimated_store_to_consumer_driving_duration) AS m2 FROM dd WHERE market_id IS NOT NULL GROUP BY 1),
g AS (SELECT median(estimated_order_place_duration) AS g1,
             median(estimated_store_to_consumer_driving_duration) AS g2 FROM dd)
SELECT dd.delivery_id,
  coalesce(dd.estimated_order_place_duration, s.s1, m.m1, g.g1)::DOUBLE AS estimated_order_place_duration,
  coalesce(dd.estimated_store_to_consumer_driving_duration, s.s2, m.m2, g.g2)::DOUBLE
    AS estimated_store_to_consumer_driving_duration
FROM dd LEFT JOIN s USING (store_id) LEFT JOIN m ON dd.market_id = m.market_id CROSS JOIN g
