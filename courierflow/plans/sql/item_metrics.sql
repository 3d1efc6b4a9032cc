-- Average item price, price range and distinct share after clipping negative prices.
WITH dd AS (SELECT DISTINCT * FROM deliveries),
c AS (SELECT delivery_id, total_items AS n, num_distinct_items AS d,
        CASE WHEN subtotal < 0 THEN 0 ELSE subtotal END AS s,
        CASE WHEN min_item_price < 0 THEN 0 ELSE min_item_price END AS lo,
        CASE WHEN max_item_price < 0 THEN 0 ELSE max_item_price END AS hi FROM dd)
SELECT delivery_id,
  s::DOUBLE / (CASE WHEN n = 0 THEN 1 ELSE n END) AS order_avg_item_price,
  (hi - lo)::INTEGER AS order_item_price_range,
  CASE WHEN n = 0 THEN NULL ELSE (CASE WHEN d = 0 THEN 1 ELSE d END)::DOUBLE / n END AS order_percent_distinct_items
FROM c
