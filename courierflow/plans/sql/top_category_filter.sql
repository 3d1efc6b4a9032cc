-- Deliveries whose cuisine is among the 20 most frequent non-NULL values (ties to the smaller value).
WITH dd AS (SELECT DISTINCT * FROM deliveries),
c AS (SELECT store_primary_category, count(DISTINCT delivery_id) AS n FROM dd
      WHERE store_primary_category IS NOT NULL GROUP BY 1),
t AS (SELECT store_primary_category FROM c ORDER BY n DESC, store_primary_category LIMIT 20)
SELECT delivery_id, store_primary_category FROM dd WHERE store_primary_category IN (SELECT * FROM t)
