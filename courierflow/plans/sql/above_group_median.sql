-- 1 when the clipped subtotal is strictly above the store's median clipped subtotal.
WITH dd AS (SELECT DISTINCT * FROM deliveries),
c AS (SELECT delivery_id, store_id, CASE WHEN subtotal < 0 THEN 0 ELSE subtotal END AS s FROM dd),
m AS (SELECT store_id, median(s) AS ms FROM c GROUP BY 1)
SELECT delivery_id, coalesce((s > ms)::INTEGER, 0)::INTEGER AS order_high_value FROM c LEFT JOIN m USING (store_id)
