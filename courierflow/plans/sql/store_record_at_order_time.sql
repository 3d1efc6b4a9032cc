-- Per order: its store's orders finished in the seven days before it, their mean duration, and those still open.
WITH d AS (SELECT DISTINCT delivery_id, store_id, created_at, actual_delivery_time FROM deliveries WHERE created_at IS NOT NULL),
f AS (SELECT store_id, created_at AS placed, actual_delivery_time AS delivered FROM d WHERE actual_delivery_time >= created_at)
SELECT delivery_id,
  count(*) FILTER (WHERE delivered < created_at AND delivered >= created_at - INTERVAL 7 DAY) AS n_finished,
  avg(epoch_us(delivered) - epoch_us(placed)) FILTER (WHERE delivered < created_at AND delivered >= created_at - INTERVAL 7 DAY) / 1e6
    AS mean_finished_seconds,
  count(*) FILTER (WHERE placed < created_at AND delivered >= created_at) AS n_open
FROM d LEFT JOIN f ON f.store_id = d.store_id AND placed <= created_at
GROUP BY delivery_id
