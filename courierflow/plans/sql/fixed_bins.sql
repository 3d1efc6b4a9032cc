-- Item count in right-closed bins (0,1], (1,3], (3,5], (5,10], (10,inf).
SELECT DISTINCT delivery_id,
  CASE WHEN total_items IS NULL OR total_items <= 0 THEN NULL
       WHEN total_items <= 1 THEN 0 WHEN total_items <= 3 THEN 1 WHEN total_items <= 5 THEN 2
       WHEN total_items <= 10 THEN 3 ELSE 4 END::INTEGER AS order_total_items_bucket
FROM deliveries
