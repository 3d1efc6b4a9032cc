-- Store means of both estimates and the store's distinct-delivery count.
WITH dd AS (SELECT DISTINCT * FROM deliveries),
s AS (SELECT store_id, avg(estimated_order_place_duration) AS store_avg_order_place_duration,
             avg(estimated_store_to_consumer_driving_duration) AS store_avg_drive_duration,
             count(DISTINCT delivery_id) AS store_order_volume FROM dd GROUP BY 1)
SELECT delivery_id, store_avg_order_place_duration, store_avg_drive_duration, store_order_volume
FROM dd LEFT JOIN s USING (store_id)
