-- Type, non-NULL count and exact distinct count of every raw column, with the table's shape.
WITH s AS (SELECT count(*) AS n_rows FROM deliveries),
c AS (
  SELECT 'delivery_id' AS column_name, 'bigint' AS data_type, count(delivery_id) AS n_non_null, count(DISTINCT delivery_id) AS n_distinct FROM deliveries
  UNION ALL SELECT 'market_id', 'string', count(market_id), count(DISTINCT market_id) FROM deliveries
  UNION ALL SELECT 'created_at', 'timestamp_ntz', count(created_at), count(DISTINCT created_at) FROM deliveries
  UNION ALL SELECT 'actual_delivery_time', 'timestamp_ntz', count(actual_delivery_time), count(DISTINCT actual_delivery_time) FROM deliveries
  UNION ALL SELECT 'store_id', 'string', count(store_id), count(DISTINCT store_id) FROM deliveries
  UNION ALL SELECT 'store_primary_category', 'string', count(store_primary_category), count(DISTINCT store_primary_category) FROM deliveries
  UNION ALL SELECT 'order_protocol', 'string', count(order_protocol), count(DISTINCT order_protocol) FROM deliveries
  UNION ALL SELECT 'total_items', 'int', count(total_items), count(DISTINCT total_items) FROM deliveries
  UNION ALL SELECT 'subtotal', 'int', count(subtotal), count(DISTINCT subtotal) FROM deliveries
  UNION ALL SELECT 'num_distinct_items', 'int', count(num_distinct_items), count(DISTINCT num_distinct_items) FROM deliveries
  UNION ALL SELECT 'min_item_price', 'int', count(min_item_price), count(DISTINCT min_item_price) FROM deliveries
  UNION ALL SELECT 'max_item_price', 'int', count(max_item_price), count(DISTINCT max_item_price) FROM deliveries
  UNION ALL SELECT 'total_onshift_dashers', 'double', count(total_onshift_dashers), count(DISTINCT total_onshift_dashers) FROM deliveries
  UNION ALL SELECT 'total_busy_dashers', 'double', count(total_busy_dashers), count(DISTINCT total_busy_dashers) FROM deliveries
  UNION ALL SELECT 'total_outstanding_orders', 'double', count(total_outstanding_orders), count(DISTINCT total_outstanding_orders) FROM deliveries
  UNION ALL SELECT 'estimated_order_place_duration', 'double', count(estimated_order_place_duration), count(DISTINCT estimated_order_place_duration) FROM deliveries
  UNION ALL SELECT 'estimated_store_to_consumer_driving_duration', 'double', count(estimated_store_to_consumer_driving_duration),
                   count(DISTINCT estimated_store_to_consumer_driving_duration) FROM deliveries)
SELECT c.column_name, c.data_type, c.n_non_null, c.n_distinct, s.n_rows, 17 AS n_columns FROM c, s
