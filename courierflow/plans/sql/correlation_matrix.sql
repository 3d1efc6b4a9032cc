-- Pairwise-complete Pearson r of every ordered pair; NULL below two pairs or for a constant side.
WITH v AS (SELECT total_items, subtotal, num_distinct_items, min_item_price, max_item_price, total_onshift_dashers, total_busy_dashers, total_outstanding_orders, estimated_order_place_duration, estimated_store_to_consumer_driving_duration, date_diff('microsecond', created_at, actual_delivery_time) / 1e6 AS duration_seconds FROM (SELECT DISTINCT * FROM deliveries)),
m AS (
SELECT 'total_items' AS column_name_a, 'total_items' AS column_name_b, regr_sxy(total_items, total_items) AS sxy, regr_sxx(total_items, total_items) AS sxx, regr_syy(total_items, total_items) AS syy FROM v
UNION ALL
SELECT 'total_items' AS column_name_a, 'subtotal' AS column_name_b, regr_sxy(subtotal, total_items) AS sxy, regr_sxx(subtotal, total_items) AS sxx, regr_syy(subtotal, total_items) AS syy FROM v
UNION ALL
SELECT 'total_items' AS column_name_a, 'num_distinct_items' AS column_name_b, regr_sxy(num_distinct_items, total_items) AS sxy, regr_sxx(num_distinct_items, total_items) AS sxx, regr_syy(num_distinct_items, total_items) AS syy FROM v
UNION ALL
SELECT 'total_items' AS column_name_a, 'min_item_price' AS column_name_b, regr_sxy(min_item_price, total_items) AS sxy, regr_sxx(min_item_price, total_items) AS sxx, regr_syy(min_item_price, total_items) AS syy FROM v
UNION ALL
SELECT 'total_items' AS column_name_a, 'max_item_price' AS column_name_b, regr_sxy(max_item_price, total_items) AS sxy, regr_sxx(max_item_price, total_items) AS sxx, regr_syy(max_item_price, total_items) AS syy FROM v
UNION ALL
SELECT 'total_items' AS column_name_a, 'total_onshift_dashers' AS column_name_b, regr_sxy(total_onshift_dashers, total_items) AS sxy, regr_sxx(total_onshift_dashers, total_items) AS sxx, regr_syy(total_onshift_dashers, total_items) AS syy FROM v
UNION ALL
SELECT 'total_items' AS column_name_a, 'total_busy_dashers' AS column_name_b, regr_sxy(total_busy_dashers, total_items) AS sxy, regr_sxx(total_busy_dashers, total_items) AS sxx, regr_syy(total_busy_dashers, total_items) AS syy FROM v
UNION ALL
SELECT 'total_items' AS column_name_a, 'total_outstanding_orders' AS column_name_b, regr_sxy(total_outstanding_orders, total_items) AS sxy, regr_sxx(total_outstanding_orders, total_items) AS sxx, regr_syy(total_outstanding_orders, total_items) AS syy FROM v
UNION ALL
SELECT 'total_items' AS column_name_a, 'estimated_order_place_duration' AS column_name_b, regr_sxy(estimated_order_place_duration, total_items) AS sxy, regr_sxx(estimated_order_place_duration, total_items) AS sxx, regr_syy(estimated_order_place_duration, total_items) AS syy FROM v
UNION ALL
SELECT 'total_items' AS column_name_a, 'estimated_store_to_consumer_driving_duration' AS column_name_b, regr_sxy(estimated_store_to_consumer_driving_duration, total_items) AS sxy, regr_sxx(estimated_store_to_consumer_driving_duration, total_items) AS sxx, regr_syy(estimated_store_to_consumer_driving_duration, total_items) AS syy FROM v
UNION ALL
SELECT 'total_items' AS column_name_a, 'duration_seconds' AS column_name_b, regr_sxy(duration_seconds, total_items) AS sxy, regr_sxx(duration_seconds, total_items) AS sxx, regr_syy(duration_seconds, total_items) AS syy FROM v
UNION ALL
SELECT 'subtotal' AS column_name_a, 'total_items' AS column_name_b, regr_sxy(total_items, subtotal) AS sxy, regr_sxx(total_items, subtotal) AS sxx, regr_syy(total_items, subtotal) AS syy FROM v
UNION ALL
SELECT 'subtotal' AS column_name_a, 'subtotal' AS column_name_b, regr_sxy(subtotal, subtotal) AS sxy, regr_sxx(subtotal, subtotal) AS sxx, regr_syy(subtotal, subtotal) AS syy FROM v
UNION ALL
SELECT 'subtotal' AS column_name_a, 'num_distinct_items' AS column_name_b, regr_sxy(num_distinct_items, subtotal) AS sxy, regr_sxx(num_distinct_items, subtotal) AS sxx, regr_syy(num_distinct_items, subtotal) AS syy FROM v
UNION ALL
SELECT 'subtotal' AS column_name_a, 'min_item_price' AS column_name_b, regr_sxy(min_item_price, subtotal) AS sxy, regr_sxx(min_item_price, subtotal) AS sxx, regr_syy(min_item_price, subtotal) AS syy FROM v
UNION ALL
SELECT 'subtotal' AS column_name_a, 'max_item_price' AS column_name_b, regr_sxy(max_item_price, subtotal) AS sxy, regr_sxx(max_item_price, subtotal) AS sxx, regr_syy(max_item_price, subtotal) AS syy FROM v
UNION ALL
SELECT 'subtotal' AS column_name_a, 'total_onshift_dashers' AS column_name_b, regr_sxy(total_onshift_dashers, subtotal) AS sxy, regr_sxx(total_onshift_dashers, subtotal) AS sxx, regr_syy(total_onshift_dashers, subtotal) AS syy FROM v
UNION ALL
SELECT 'subtotal' AS column_name_a, 'total_busy_dashers' AS column_name_b, regr_sxy(total_busy_dashers, subtotal) AS sxy, regr_sxx(total_busy_dashers, subtotal) AS sxx, regr_syy(total_busy_dashers, subtotal) AS syy FROM v
UNION ALL
SELECT 'subtotal' AS column_name_a, 'total_outstanding_orders' AS column_name_b, regr_sxy(total_outstanding_orders, subtotal) AS sxy, regr_sxx(total_outstanding_orders, subtotal) AS sxx, regr_syy(total_outstanding_orders, subtotal) AS syy FROM v
UNION ALL
SELECT 'subtotal' AS column_name_a, 'estimated_order_place_duration' AS column_name_b, regr_sxy(estimated_order_place_duration, subtotal) AS sxy, regr_sxx(estimated_order_place_duration, subtotal) AS sxx, regr_syy(estimated_order_place_duration, subtotal) AS syy FROM v
UNION ALL
SELECT 'subtotal' AS column_name_a, 'estimated_store_to_consumer_driving_duration' AS column_name_b, regr_sxy(estimated_store_to_consumer_driving_duration, subtotal) AS sxy, regr_sxx(estimated_store_to_consumer_driving_duration, subtotal) AS sxx, regr_syy(estimated_store_to_consumer_driving_duration, subtotal) AS syy FROM v
UNION ALL
SELECT 'subtotal' AS column_name_a, 'duration_seconds' AS column_name_b, regr_sxy(duration_seconds, subtotal) AS sxy, regr_sxx(duration_seconds, subtotal) AS sxx, regr_syy(duration_seconds, subtotal) AS syy FROM v
UNION ALL
SELECT 'num_distinct_items' AS column_name_a, 'total_items' AS column_name_b, regr_sxy(total_items, num_distinct_items) AS sxy, regr_sxx(total_items, num_distinct_items) AS sxx, regr_syy(total_items, num_distinct_items) AS syy FROM v
UNION ALL
SELECT 'num_distinct_items' AS column_name_a, 'subtotal' AS column_name_b, regr_sxy(subtotal, num_distinct_items) AS sxy, regr_sxx(subtotal, num_distinct_items) AS sxx, regr_syy(subtotal, num_distinct_items) AS syy FROM v
UNION ALL
SELECT 'num_distinct_items' AS column_name_a, 'num_distinct_items' AS column_name_b, regr_sxy(num_distinct_items, num_distinct_items) AS sxy, regr_sxx(num_distinct_items, num_distinct_items) AS sxx, regr_syy(num_distinct_items, num_distinct_items) AS syy FROM v
UNION ALL
SELECT 'num_distinct_items' AS column_name_a, 'min_item_price' AS column_name_b, regr_sxy(min_item_price, num_distinct_items) AS sxy, regr_sxx(min_item_price, num_distinct_items) AS sxx, regr_syy(min_item_price, num_distinct_items) AS syy FROM v
UNION ALL
SELECT 'num_distinct_items' AS column_name_a, 'max_item_price' AS column_name_b, regr_sxy(max_item_price, num_distinct_items) AS sxy, regr_sxx(max_item_price, num_distinct_items) AS sxx, regr_syy(max_item_price, num_distinct_items) AS syy FROM v
UNION ALL
SELECT 'num_distinct_items' AS column_name_a, 'total_onshift_dashers' AS column_name_b, regr_sxy(total_onshift_dashers, num_distinct_items) AS sxy, regr_sxx(total_onshift_dashers, num_distinct_items) AS sxx, regr_syy(total_onshift_dashers, num_distinct_items) AS syy FROM v
UNION ALL
SELECT 'num_distinct_items' AS column_name_a, 'total_busy_dashers' AS column_name_b, regr_sxy(total_busy_dashers, num_distinct_items) AS sxy, regr_sxx(total_busy_dashers, num_distinct_items) AS sxx, regr_syy(total_busy_dashers, num_distinct_items) AS syy FROM v
UNION ALL
SELECT 'num_distinct_items' AS column_name_a, 'total_outstanding_orders' AS column_name_b, regr_sxy(total_outstanding_orders, num_distinct_items) AS sxy, regr_sxx(total_outstanding_orders, num_distinct_items) AS sxx, regr_syy(total_outstanding_orders, num_distinct_items) AS syy FROM v
UNION ALL
SELECT 'num_distinct_items' AS column_name_a, 'estimated_order_place_duration' AS column_name_b, regr_sxy(estimated_order_place_duration, num_distinct_items) AS sxy, regr_sxx(estimated_order_place_duration, num_distinct_items) AS sxx, regr_syy(estimated_order_place_duration, num_distinct_items) AS syy FROM v
UNION ALL
SELECT 'num_distinct_items' AS column_name_a, 'estimated_store_to_consumer_driving_duration' AS column_name_b, regr_sxy(estimated_store_to_consumer_driving_duration, num_distinct_items) AS sxy, regr_sxx(estimated_store_to_consumer_driving_duration, num_distinct_items) AS sxx, regr_syy(estimated_store_to_consumer_driving_duration, num_distinct_items) AS syy FROM v
UNION ALL
SELECT 'num_distinct_items' AS column_name_a, 'duration_seconds' AS column_name_b, regr_sxy(duration_seconds, num_distinct_items) AS sxy, regr_sxx(duration_seconds, num_distinct_items) AS sxx, regr_syy(duration_seconds, num_distinct_items) AS syy FROM v
UNION ALL
SELECT 'min_item_price' AS column_name_a, 'total_items' AS column_name_b, regr_sxy(total_items, min_item_price) AS sxy, regr_sxx(total_items, min_item_price) AS sxx, regr_syy(total_items, min_item_price) AS syy FROM v
UNION ALL
SELECT 'min_item_price' AS column_name_a, 'subtotal' AS column_name_b, regr_sxy(subtotal, min_item_price) AS sxy, regr_sxx(subtotal, min_item_price) AS sxx, regr_syy(subtotal, min_item_price) AS syy FROM v
UNION ALL
SELECT 'min_item_price' AS column_name_a, 'num_distinct_items' AS column_name_b, regr_sxy(num_distinct_items, min_item_price) AS sxy, regr_sxx(num_distinct_items, min_item_price) AS sxx, regr_syy(num_distinct_items, min_item_price) AS syy FROM v
UNION ALL
SELECT 'min_item_price' AS column_name_a, 'min_item_price' AS column_name_b, regr_sxy(min_item_price, min_item_price) AS sxy, regr_sxx(min_item_price, min_item_price) AS sxx, regr_syy(min_item_price, min_item_price) AS syy FROM v
UNION ALL
SELECT 'min_item_price' AS column_name_a, 'max_item_price' AS column_name_b, regr_sxy(max_item_price, min_item_price) AS sxy, regr_sxx(max_item_price, min_item_price) AS sxx, regr_syy(max_item_price, min_item_price) AS syy FROM v
UNION ALL
SELECT 'min_item_price' AS column_name_a, 'total_onshift_dashers' AS column_name_b, regr_sxy(total_onshift_dashers, min_item_price) AS sxy, regr_sxx(total_onshift_dashers, min_item_price) AS sxx, regr_syy(total_onshift_dashers, min_item_price) AS syy FROM v
UNION ALL
SELECT 'min_item_price' AS column_name_a, 'total_busy_dashers' AS column_name_b, regr_sxy(total_busy_dashers, min_item_price) AS sxy, regr_sxx(total_busy_dashers, min_item_price) AS sxx, regr_syy(total_busy_dashers, min_item_price) AS syy FROM v
UNION ALL
SELECT 'min_item_price' AS column_name_a, 'total_outstanding_orders' AS column_name_b, regr_sxy(total_outstanding_orders, min_item_price) AS sxy, regr_sxx(total_outstanding_orders, min_item_price) AS sxx, regr_syy(total_outstanding_orders, min_item_price) AS syy FROM v
UNION ALL
SELECT 'min_item_price' AS column_name_a, 'estimated_order_place_duration' AS column_name_b, regr_sxy(estimated_order_place_duration, min_item_price) AS sxy, regr_sxx(estimated_order_place_duration, min_item_price) AS sxx, regr_syy(estimated_order_place_duration, min_item_price) AS syy FROM v
UNION ALL
SELECT 'min_item_price' AS column_name_a, 'estimated_store_to_consumer_driving_duration' AS column_name_b, regr_sxy(estimated_store_to_consumer_driving_duration, min_item_price) AS sxy, regr_sxx(estimated_store_to_consumer_driving_duration, min_item_price) AS sxx, regr_syy(estimated_store_to_consumer_driving_duration, min_item_price) AS syy FROM v
UNION ALL
SELECT 'min_item_price' AS column_name_a, 'duration_seconds' AS column_name_b, regr_sxy(duration_seconds, min_item_price) AS sxy, regr_sxx(duration_seconds, min_item_price) AS sxx, regr_syy(duration_seconds, min_item_price) AS syy FROM v
UNION ALL
SELECT 'max_item_price' AS column_name_a, 'total_items' AS column_name_b, regr_sxy(total_items, max_item_price) AS sxy, regr_sxx(total_items, max_item_price) AS sxx, regr_syy(total_items, max_item_price) AS syy FROM v
UNION ALL
SELECT 'max_item_price' AS column_name_a, 'subtotal' AS column_name_b, regr_sxy(subtotal, max_item_price) AS sxy, regr_sxx(subtotal, max_item_price) AS sxx, regr_syy(subtotal, max_item_price) AS syy FROM v
UNION ALL
SELECT 'max_item_price' AS column_name_a, 'num_distinct_items' AS column_name_b, regr_sxy(num_distinct_items, max_item_price) AS sxy, regr_sxx(num_distinct_items, max_item_price) AS sxx, regr_syy(num_distinct_items, max_item_price) AS syy FROM v
UNION ALL
SELECT 'max_item_price' AS column_name_a, 'min_item_price' AS column_name_b, regr_sxy(min_item_price, max_item_price) AS sxy, regr_sxx(min_item_price, max_item_price) AS sxx, regr_syy(min_item_price, max_item_price) AS syy FROM v
UNION ALL
SELECT 'max_item_price' AS column_name_a, 'max_item_price' AS column_name_b, regr_sxy(max_item_price, max_item_price) AS sxy, regr_sxx(max_item_price, max_item_price) AS sxx, regr_syy(max_item_price, max_item_price) AS syy FROM v
UNION ALL
SELECT 'max_item_price' AS column_name_a, 'total_onshift_dashers' AS column_name_b, regr_sxy(total_onshift_dashers, max_item_price) AS sxy, regr_sxx(total_onshift_dashers, max_item_price) AS sxx, regr_syy(total_onshift_dashers, max_item_price) AS syy FROM v
UNION ALL
SELECT 'max_item_price' AS column_name_a, 'total_busy_dashers' AS column_name_b, regr_sxy(total_busy_dashers, max_item_price) AS sxy, regr_sxx(total_busy_dashers, max_item_price) AS sxx, regr_syy(total_busy_dashers, max_item_price) AS syy FROM v
UNION ALL
SELECT 'max_item_price' AS column_name_a, 'total_outstanding_orders' AS column_name_b, regr_sxy(total_outstanding_orders, max_item_price) AS sxy, regr_sxx(total_outstanding_orders, max_item_price) AS sxx, regr_syy(total_outstanding_orders, max_item_price) AS syy FROM v
UNION ALL
SELECT 'max_item_price' AS column_name_a, 'estimated_order_place_duration' AS column_name_b, regr_sxy(estimated_order_place_duration, max_item_price) AS sxy, regr_sxx(estimated_order_place_duration, max_item_price) AS sxx, regr_syy(estimated_order_place_duration, max_item_price) AS syy FROM v
UNION ALL
SELECT 'max_item_price' AS column_name_a, 'estimated_store_to_consumer_driving_duration' AS column_name_b, regr_sxy(estimated_store_to_consumer_driving_duration, max_item_price) AS sxy, regr_sxx(estimated_store_to_consumer_driving_duration, max_item_price) AS sxx, regr_syy(estimated_store_to_consumer_driving_duration, max_item_price) AS syy FROM v
UNION ALL
SELECT 'max_item_price' AS column_name_a, 'duration_seconds' AS column_name_b, regr_sxy(duration_seconds, max_item_price) AS sxy, regr_sxx(duration_seconds, max_item_price) AS sxx, regr_syy(duration_seconds, max_item_price) AS syy FROM v
UNION ALL
SELECT 'total_onshift_dashers' AS column_name_a, 'total_items' AS column_name_b, regr_sxy(total_items, total_onshift_dashers) AS sxy, regr_sxx(total_items, total_onshift_dashers) AS sxx, regr_syy(total_items, total_onshift_dashers) AS syy FROM v
UNION ALL
SELECT 'total_onshift_dashers' AS column_name_a, 'subtotal' AS column_name_b, regr_sxy(subtotal, total_onshift_dashers) AS sxy, regr_sxx(subtotal, total_onshift_dashers) AS sxx, regr_syy(subtotal, total_onshift_dashers) AS syy FROM v
UNION ALL
SELECT 'total_onshift_dashers' AS column_name_a, 'num_distinct_items' AS column_name_b, regr_sxy(num_distinct_items, total_onshift_dashers) AS sxy, regr_sxx(num_distinct_items, total_onshift_dashers) AS sxx, regr_syy(num_distinct_items, total_onshift_dashers) AS syy FROM v
UNION ALL
SELECT 'total_onshift_dashers' AS column_name_a, 'min_item_price' AS column_name_b, regr_sxy(min_item_price, total_onshift_dashers) AS sxy, regr_sxx(min_item_price, total_onshift_dashers) AS sxx, regr_syy(min_item_price, total_onshift_dashers) AS syy FROM v
UNION ALL
SELECT 'total_onshift_dashers' AS column_name_a, 'max_item_price' AS column_name_b, regr_sxy(max_item_price, total_onshift_dashers) AS sxy, regr_sxx(max_item_price, total_onshift_dashers) AS sxx, regr_syy(max_item_price, total_onshift_dashers) AS syy FROM v
UNION ALL
SELECT 'total_onshift_dashers' AS column_name_a, 'total_onshift_dashers' AS column_name_b, regr_sxy(total_onshift_dashers, total_onshift_dashers) AS sxy, regr_sxx(total_onshift_dashers, total_onshift_dashers) AS sxx, regr_syy(total_onshift_dashers, total_onshift_dashers) AS syy FROM v
UNION ALL
SELECT 'total_onshift_dashers' AS column_name_a, 'total_busy_dashers' AS column_name_b, regr_sxy(total_busy_dashers, total_onshift_dashers) AS sxy, regr_sxx(total_busy_dashers, total_onshift_dashers) AS sxx, regr_syy(total_busy_dashers, total_onshift_dashers) AS syy FROM v
UNION ALL
SELECT 'total_onshift_dashers' AS column_name_a, 'total_outstanding_orders' AS column_name_b, regr_sxy(total_outstanding_orders, total_onshift_dashers) AS sxy, regr_sxx(total_outstanding_orders, total_onshift_dashers) AS sxx, regr_syy(total_outstanding_orders, total_onshift_dashers) AS syy FROM v
UNION ALL
SELECT 'total_onshift_dashers' AS column_name_a, 'estimated_order_place_duration' AS column_name_b, regr_sxy(estimated_order_place_duration, total_onshift_dashers) AS sxy, regr_sxx(estimated_order_place_duration, total_onshift_dashers) AS sxx, regr_syy(estimated_order_place_duration, total_onshift_dashers) AS syy FROM v
UNION ALL
SELECT 'total_onshift_dashers' AS column_name_a, 'estimated_store_to_consumer_driving_duration' AS column_name_b, regr_sxy(estimated_store_to_consumer_driving_duration, total_onshift_dashers) AS sxy, regr_sxx(estimated_store_to_consumer_driving_duration, total_onshift_dashers) AS sxx, regr_syy(estimated_store_to_consumer_driving_duration, total_onshift_dashers) AS syy FROM v
UNION ALL
SELECT 'total_onshift_dashers' AS column_name_a, 'duration_seconds' AS column_name_b, regr_sxy(duration_seconds, total_onshift_dashers) AS sxy, regr_sxx(duration_seconds, total_onshift_dashers) AS sxx, regr_syy(duration_seconds, total_onshift_dashers) AS syy FROM v
UNION ALL
SELECT 'total_busy_dashers' AS column_name_a, 'total_items' AS column_name_b, regr_sxy(total_items, total_busy_dashers) AS sxy, regr_sxx(total_items, total_busy_dashers) AS sxx, regr_syy(total_items, total_busy_dashers) AS syy FROM v
UNION ALL
SELECT 'total_busy_dashers' AS column_name_a, 'subtotal' AS column_name_b, regr_sxy(subtotal, total_busy_dashers) AS sxy, regr_sxx(subtotal, total_busy_dashers) AS sxx, regr_syy(subtotal, total_busy_dashers) AS syy FROM v
UNION ALL
SELECT 'total_busy_dashers' AS column_name_a, 'num_distinct_items' AS column_name_b, regr_sxy(num_distinct_items, total_busy_dashers) AS sxy, regr_sxx(num_distinct_items, total_busy_dashers) AS sxx, regr_syy(num_distinct_items, total_busy_dashers) AS syy FROM v
UNION ALL
SELECT 'total_busy_dashers' AS column_name_a, 'min_item_price' AS column_name_b, regr_sxy(min_item_price, total_busy_dashers) AS sxy, regr_sxx(min_item_price, total_busy_dashers) AS sxx, regr_syy(min_item_price, total_busy_dashers) AS syy FROM v
UNION ALL
SELECT 'total_busy_dashers' AS column_name_a, 'max_item_price' AS column_name_b, regr_sxy(max_item_price, total_busy_dashers) AS sxy, regr_sxx(max_item_price, total_busy_dashers) AS sxx, regr_syy(max_item_price, total_busy_dashers) AS syy FROM v
UNION ALL
SELECT 'total_busy_dashers' AS column_name_a, 'total_onshift_dashers' AS column_name_b, regr_sxy(total_onshift_dashers, total_busy_dashers) AS sxy, regr_sxx(total_onshift_dashers, total_busy_dashers) AS sxx, regr_syy(total_onshift_dashers, total_busy_dashers) AS syy FROM v
UNION ALL
SELECT 'total_busy_dashers' AS column_name_a, 'total_busy_dashers' AS column_name_b, regr_sxy(total_busy_dashers, total_busy_dashers) AS sxy, regr_sxx(total_busy_dashers, total_busy_dashers) AS sxx, regr_syy(total_busy_dashers, total_busy_dashers) AS syy FROM v
UNION ALL
SELECT 'total_busy_dashers' AS column_name_a, 'total_outstanding_orders' AS column_name_b, regr_sxy(total_outstanding_orders, total_busy_dashers) AS sxy, regr_sxx(total_outstanding_orders, total_busy_dashers) AS sxx, regr_syy(total_outstanding_orders, total_busy_dashers) AS syy FROM v
UNION ALL
SELECT 'total_busy_dashers' AS column_name_a, 'estimated_order_place_duration' AS column_name_b, regr_sxy(estimated_order_place_duration, total_busy_dashers) AS sxy, regr_sxx(estimated_order_place_duration, total_busy_dashers) AS sxx, regr_syy(estimated_order_place_duration, total_busy_dashers) AS syy FROM v
UNION ALL
SELECT 'total_busy_dashers' AS column_name_a, 'estimated_store_to_consumer_driving_duration' AS column_name_b, regr_sxy(estimated_store_to_consumer_driving_duration, total_busy_dashers) AS sxy, regr_sxx(estimated_store_to_consumer_driving_duration, total_busy_dashers) AS sxx, regr_syy(estimated_store_to_consumer_driving_duration, total_busy_dashers) AS syy FROM v
UNION ALL
SELECT 'total_busy_dashers' AS column_name_a, 'duration_seconds' AS column_name_b, regr_sxy(duration_seconds, total_busy_dashers) AS sxy, regr_sxx(duration_seconds, total_busy_dashers) AS sxx, regr_syy(duration_seconds, total_busy_dashers) AS syy FROM v
UNION ALL
SELECT 'total_outstanding_orders' AS column_name_a, 'total_items' AS column_name_b, regr_sxy(total_items, total_outstanding_orders) AS sxy, regr_sxx(total_items, total_outstanding_orders) AS sxx, regr_syy(total_items, total_outstanding_orders) AS syy FROM v
UNION ALL
SELECT 'total_outstanding_orders' AS column_name_a, 'subtotal' AS column_name_b, regr_sxy(subtotal, total_outstanding_orders) AS sxy, regr_sxx(subtotal, total_outstanding_orders) AS sxx, regr_syy(subtotal, total_outstanding_orders) AS syy FROM v
UNION ALL
SELECT 'total_outstanding_orders' AS column_name_a, 'num_distinct_items' AS column_name_b, regr_sxy(num_distinct_items, total_outstanding_orders) AS sxy, regr_sxx(num_distinct_items, total_outstanding_orders) AS sxx, regr_syy(num_distinct_items, total_outstanding_orders) AS syy FROM v
UNION ALL
SELECT 'total_outstanding_orders' AS column_name_a, 'min_item_price' AS column_name_b, regr_sxy(min_item_price, total_outstanding_orders) AS sxy, regr_sxx(min_item_price, total_outstanding_orders) AS sxx, regr_syy(min_item_price, total_outstanding_orders) AS syy FROM v
UNION ALL
SELECT 'total_outstanding_orders' AS column_name_a, 'max_item_price' AS column_name_b, regr_sxy(max_item_price, total_outstanding_orders) AS sxy, regr_sxx(max_item_price, total_outstanding_orders) AS sxx, regr_syy(max_item_price, total_outstanding_orders) AS syy FROM v
UNION ALL
SELECT 'total_outstanding_orders' AS column_name_a, 'total_onshift_dashers' AS column_name_b, regr_sxy(total_onshift_dashers, total_outstanding_orders) AS sxy, regr_sxx(total_onshift_dashers, total_outstanding_orders) AS sxx, regr_syy(total_onshift_dashers, total_outstanding_orders) AS syy FROM v
UNION ALL
SELECT 'total_outstanding_orders' AS column_name_a, 'total_busy_dashers' AS column_name_b, regr_sxy(total_busy_dashers, total_outstanding_orders) AS sxy, regr_sxx(total_busy_dashers, total_outstanding_orders) AS sxx, regr_syy(total_busy_dashers, total_outstanding_orders) AS syy FROM v
UNION ALL
SELECT 'total_outstanding_orders' AS column_name_a, 'total_outstanding_orders' AS column_name_b, regr_sxy(total_outstanding_orders, total_outstanding_orders) AS sxy, regr_sxx(total_outstanding_orders, total_outstanding_orders) AS sxx, regr_syy(total_outstanding_orders, total_outstanding_orders) AS syy FROM v
UNION ALL
SELECT 'total_outstanding_orders' AS column_name_a, 'estimated_order_place_duration' AS column_name_b, regr_sxy(estimated_order_place_duration, total_outstanding_orders) AS sxy, regr_sxx(estimated_order_place_duration, total_outstanding_orders) AS sxx, regr_syy(estimated_order_place_duration, total_outstanding_orders) AS syy FROM v
UNION ALL
SELECT 'total_outstanding_orders' AS column_name_a, 'estimated_store_to_consumer_driving_duration' AS column_name_b, regr_sxy(estimated_store_to_consumer_driving_duration, total_outstanding_orders) AS sxy, regr_sxx(estimated_store_to_consumer_driving_duration, total_outstanding_orders) AS sxx, regr_syy(estimated_store_to_consumer_driving_duration, total_outstanding_orders) AS syy FROM v
UNION ALL
SELECT 'total_outstanding_orders' AS column_name_a, 'duration_seconds' AS column_name_b, regr_sxy(duration_seconds, total_outstanding_orders) AS sxy, regr_sxx(duration_seconds, total_outstanding_orders) AS sxx, regr_syy(duration_seconds, total_outstanding_orders) AS syy FROM v
UNION ALL
SELECT 'estimated_order_place_duration' AS column_name_a, 'total_items' AS column_name_b, regr_sxy(total_items, estimated_order_place_duration) AS sxy, regr_sxx(total_items, estimated_order_place_duration) AS sxx, regr_syy(total_items, estimated_order_place_duration) AS syy FROM v
UNION ALL
SELECT 'estimated_order_place_duration' AS column_name_a, 'subtotal' AS column_name_b, regr_sxy(subtotal, estimated_order_place_duration) AS sxy, regr_sxx(subtotal, estimated_order_place_duration) AS sxx, regr_syy(subtotal, estimated_order_place_duration) AS syy FROM v
UNION ALL
SELECT 'estimated_order_place_duration' AS column_name_a, 'num_distinct_items' AS column_name_b, regr_sxy(num_distinct_items, estimated_order_place_duration) AS sxy, regr_sxx(num_distinct_items, estimated_order_place_duration) AS sxx, regr_syy(num_distinct_items, estimated_order_place_duration) AS syy FROM v
UNION ALL
SELECT 'estimated_order_place_duration' AS column_name_a, 'min_item_price' AS column_name_b, regr_sxy(min_item_price, estimated_order_place_duration) AS sxy, regr_sxx(min_item_price, estimated_order_place_duration) AS sxx, regr_syy(min_item_price, estimated_order_place_duration) AS syy FROM v
UNION ALL
SELECT 'estimated_order_place_duration' AS column_name_a, 'max_item_price' AS column_name_b, regr_sxy(max_item_price, estimated_order_place_duration) AS sxy, regr_sxx(max_item_price, estimated_order_place_duration) AS sxx, regr_syy(max_item_price, estimated_order_place_duration) AS syy FROM v
UNION ALL
SELECT 'estimated_order_place_duration' AS column_name_a, 'total_onshift_dashers' AS column_name_b, regr_sxy(total_onshift_dashers, estimated_order_place_duration) AS sxy, regr_sxx(total_onshift_dashers, estimated_order_place_duration) AS sxx, regr_syy(total_onshift_dashers, estimated_order_place_duration) AS syy FROM v
UNION ALL
SELECT 'estimated_order_place_duration' AS column_name_a, 'total_busy_dashers' AS column_name_b, regr_sxy(total_busy_dashers, estimated_order_place_duration) AS sxy, regr_sxx(total_busy_dashers, estimated_order_place_duration) AS sxx, regr_syy(total_busy_dashers, estimated_order_place_duration) AS syy FROM v
UNION ALL
SELECT 'estimated_order_place_duration' AS column_name_a, 'total_outstanding_orders' AS column_name_b, regr_sxy(total_outstanding_orders, estimated_order_place_duration) AS sxy, regr_sxx(total_outstanding_orders, estimated_order_place_duration) AS sxx, regr_syy(total_outstanding_orders, estimated_order_place_duration) AS syy FROM v
UNION ALL
SELECT 'estimated_order_place_duration' AS column_name_a, 'estimated_order_place_duration' AS column_name_b, regr_sxy(estimated_order_place_duration, estimated_order_place_duration) AS sxy, regr_sxx(estimated_order_place_duration, estimated_order_place_duration) AS sxx, regr_syy(estimated_order_place_duration, estimated_order_place_duration) AS syy FROM v
UNION ALL
SELECT 'estimated_order_place_duration' AS column_name_a, 'estimated_store_to_consumer_driving_duration' AS column_name_b, regr_sxy(estimated_store_to_consumer_driving_duration, estimated_order_place_duration) AS sxy, regr_sxx(estimated_store_to_consumer_driving_duration, estimated_order_place_duration) AS sxx, regr_syy(estimated_store_to_consumer_driving_duration, estimated_order_place_duration) AS syy FROM v
UNION ALL
SELECT 'estimated_order_place_duration' AS column_name_a, 'duration_seconds' AS column_name_b, regr_sxy(duration_seconds, estimated_order_place_duration) AS sxy, regr_sxx(duration_seconds, estimated_order_place_duration) AS sxx, regr_syy(duration_seconds, estimated_order_place_duration) AS syy FROM v
UNION ALL
SELECT 'estimated_store_to_consumer_driving_duration' AS column_name_a, 'total_items' AS column_name_b, regr_sxy(total_items, estimated_store_to_consumer_driving_duration) AS sxy, regr_sxx(total_items, estimated_store_to_consumer_driving_duration) AS sxx, regr_syy(total_items, estimated_store_to_consumer_driving_duration) AS syy FROM v
UNION ALL
SELECT 'estimated_store_to_consumer_driving_duration' AS column_name_a, 'subtotal' AS column_name_b, regr_sxy(subtotal, estimated_store_to_consumer_driving_duration) AS sxy, regr_sxx(subtotal, estimated_store_to_consumer_driving_duration) AS sxx, regr_syy(subtotal, estimated_store_to_consumer_driving_duration) AS syy FROM v
UNION ALL
SELECT 'estimated_store_to_consumer_driving_duration' AS column_name_a, 'num_distinct_items' AS column_name_b, regr_sxy(num_distinct_items, estimated_store_to_consumer_driving_duration) AS sxy, regr_sxx(num_distinct_items, estimated_store_to_consumer_driving_duration) AS sxx, regr_syy(num_distinct_items, estimated_store_to_consumer_driving_duration) AS syy FROM v
UNION ALL
SELECT 'estimated_store_to_consumer_driving_duration' AS column_name_a, 'min_item_price' AS column_name_b, regr_sxy(min_item_price, estimated_store_to_consumer_driving_duration) AS sxy, regr_sxx(min_item_price, estimated_store_to_consumer_driving_duration) AS sxx, regr_syy(min_item_price, estimated_store_to_consumer_driving_duration) AS syy FROM v
UNION ALL
SELECT 'estimated_store_to_consumer_driving_duration' AS column_name_a, 'max_item_price' AS column_name_b, regr_sxy(max_item_price, estimated_store_to_consumer_driving_duration) AS sxy, regr_sxx(max_item_price, estimated_store_to_consumer_driving_duration) AS sxx, regr_syy(max_item_price, estimated_store_to_consumer_driving_duration) AS syy FROM v
UNION ALL
SELECT 'estimated_store_to_consumer_driving_duration' AS column_name_a, 'total_onshift_dashers' AS column_name_b, regr_sxy(total_onshift_dashers, estimated_store_to_consumer_driving_duration) AS sxy, regr_sxx(total_onshift_dashers, estimated_store_to_consumer_driving_duration) AS sxx, regr_syy(total_onshift_dashers, estimated_store_to_consumer_driving_duration) AS syy FROM v
UNION ALL
SELECT 'estimated_store_to_consumer_driving_duration' AS column_name_a, 'total_busy_dashers' AS column_name_b, regr_sxy(total_busy_dashers, estimated_store_to_consumer_driving_duration) AS sxy, regr_sxx(total_busy_dashers, estimated_store_to_consumer_driving_duration) AS sxx, regr_syy(total_busy_dashers, estimated_store_to_consumer_driving_duration) AS syy FROM v
UNION ALL
SELECT 'estimated_store_to_consumer_driving_duration' AS column_name_a, 'total_outstanding_orders' AS column_name_b, regr_sxy(total_outstanding_orders, estimated_store_to_consumer_driving_duration) AS sxy, regr_sxx(total_outstanding_orders, estimated_store_to_consumer_driving_duration) AS sxx, regr_syy(total_outstanding_orders, estimated_store_to_consumer_driving_duration) AS syy FROM v
UNION ALL
SELECT 'estimated_store_to_consumer_driving_duration' AS column_name_a, 'estimated_order_place_duration' AS column_name_b, regr_sxy(estimated_order_place_duration, estimated_store_to_consumer_driving_duration) AS sxy, regr_sxx(estimated_order_place_duration, estimated_store_to_consumer_driving_duration) AS sxx, regr_syy(estimated_order_place_duration, estimated_store_to_consumer_driving_duration) AS syy FROM v
UNION ALL
SELECT 'estimated_store_to_consumer_driving_duration' AS column_name_a, 'estimated_store_to_consumer_driving_duration' AS column_name_b, regr_sxy(estimated_store_to_consumer_driving_duration, estimated_store_to_consumer_driving_duration) AS sxy, regr_sxx(estimated_store_to_consumer_driving_duration, estimated_store_to_consumer_driving_duration) AS sxx, regr_syy(estimated_store_to_consumer_driving_duration, estimated_store_to_consumer_driving_duration) AS syy FROM v
UNION ALL
SELECT 'estimated_store_to_consumer_driving_duration' AS column_name_a, 'duration_seconds' AS column_name_b, regr_sxy(duration_seconds, estimated_store_to_consumer_driving_duration) AS sxy, regr_sxx(duration_seconds, estimated_store_to_consumer_driving_duration) AS sxx, regr_syy(duration_seconds, estimated_store_to_consumer_driving_duration) AS syy FROM v
UNION ALL
SELECT 'duration_seconds' AS column_name_a, 'total_items' AS column_name_b, regr_sxy(total_items, duration_seconds) AS sxy, regr_sxx(total_items, duration_seconds) AS sxx, regr_syy(total_items, duration_seconds) AS syy FROM v
UNION ALL
SELECT 'duration_seconds' AS column_name_a, 'subtotal' AS column_name_b, regr_sxy(subtotal, duration_seconds) AS sxy, regr_sxx(subtotal, duration_seconds) AS sxx, regr_syy(subtotal, duration_seconds) AS syy FROM v
UNION ALL
SELECT 'duration_seconds' AS column_name_a, 'num_distinct_items' AS column_name_b, regr_sxy(num_distinct_items, duration_seconds) AS sxy, regr_sxx(num_distinct_items, duration_seconds) AS sxx, regr_syy(num_distinct_items, duration_seconds) AS syy FROM v
UNION ALL
SELECT 'duration_seconds' AS column_name_a, 'min_item_price' AS column_name_b, regr_sxy(min_item_price, duration_seconds) AS sxy, regr_sxx(min_item_price, duration_seconds) AS sxx, regr_syy(min_item_price, duration_seconds) AS syy FROM v
UNION ALL
SELECT 'duration_seconds' AS column_name_a, 'max_item_price' AS column_name_b, regr_sxy(max_item_price, duration_seconds) AS sxy, regr_sxx(max_item_price, duration_seconds) AS sxx, regr_syy(max_item_price, duration_seconds) AS syy FROM v
UNION ALL
SELECT 'duration_seconds' AS column_name_a, 'total_onshift_dashers' AS column_name_b, regr_sxy(total_onshift_dashers, duration_seconds) AS sxy, regr_sxx(total_onshift_dashers, duration_seconds) AS sxx, regr_syy(total_onshift_dashers, duration_seconds) AS syy FROM v
UNION ALL
SELECT 'duration_seconds' AS column_name_a, 'total_busy_dashers' AS column_name_b, regr_sxy(total_busy_dashers, duration_seconds) AS sxy, regr_sxx(total_busy_dashers, duration_seconds) AS sxx, regr_syy(total_busy_dashers, duration_seconds) AS syy FROM v
UNION ALL
SELECT 'duration_seconds' AS column_name_a, 'total_outstanding_orders' AS column_name_b, regr_sxy(total_outstanding_orders, duration_seconds) AS sxy, regr_sxx(total_outstanding_orders, duration_seconds) AS sxx, regr_syy(total_outstanding_orders, duration_seconds) AS syy FROM v
UNION ALL
SELECT 'duration_seconds' AS column_name_a, 'estimated_order_place_duration' AS column_name_b, regr_sxy(estimated_order_place_duration, duration_seconds) AS sxy, regr_sxx(estimated_order_place_duration, duration_seconds) AS sxx, regr_syy(estimated_order_place_duration, duration_seconds) AS syy FROM v
UNION ALL
SELECT 'duration_seconds' AS column_name_a, 'estimated_store_to_consumer_driving_duration' AS column_name_b, regr_sxy(estimated_store_to_consumer_driving_duration, duration_seconds) AS sxy, regr_sxx(estimated_store_to_consumer_driving_duration, duration_seconds) AS sxx, regr_syy(estimated_store_to_consumer_driving_duration, duration_seconds) AS syy FROM v
UNION ALL
SELECT 'duration_seconds' AS column_name_a, 'duration_seconds' AS column_name_b, regr_sxy(duration_seconds, duration_seconds) AS sxy, regr_sxx(duration_seconds, duration_seconds) AS sxx, regr_syy(duration_seconds, duration_seconds) AS syy FROM v)
SELECT column_name_a AS column_a, column_name_b AS column_b,
  CASE WHEN sxx IS NULL OR sxx = 0 OR syy = 0 THEN NULL WHEN column_name_a = column_name_b THEN 1.0
       ELSE greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END AS r
FROM m
