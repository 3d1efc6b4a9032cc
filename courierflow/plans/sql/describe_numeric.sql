-- Count, mean, sample deviation, minimum, interpolated quartiles and maximum per numeric column.
WITH dd AS (SELECT DISTINCT * FROM deliveries)
SELECT 'total_items' AS column_name, count(total_items) AS n, avg(total_items) AS mean, CASE WHEN count(total_items) >= 2 THEN stddev_samp(total_items) END AS std, min(total_items)::DOUBLE AS min, quantile_cont(total_items::DOUBLE, 0.25) AS p25, quantile_cont(total_items::DOUBLE, 0.5) AS p50, quantile_cont(total_items::DOUBLE, 0.75) AS p75, max(total_items)::DOUBLE AS max FROM dd
UNION ALL
SELECT 'subtotal' AS column_name, count(subtotal) AS n, avg(subtotal) AS mean, CASE WHEN count(subtotal) >= 2 THEN stddev_samp(subtotal) END AS std, min(subtotal)::DOUBLE AS min, quantile_cont(subtotal::DOUBLE, 0.25) AS p25, quantile_cont(subtotal::DOUBLE, 0.5) AS p50, quantile_cont(subtotal::DOUBLE, 0.75) AS p75, max(subtotal)::DOUBLE AS max FROM dd
UNION ALL
SELECT 'num_distinct_items' AS column_name, count(num_distinct_items) AS n, avg(num_distinct_items) AS mean, CASE WHEN count(num_distinct_items) >= 2 THEN stddev_samp(num_distinct_items) END AS std, min(num_distinct_items)::DOUBLE AS min, quantile_cont(num_distinct_items::DOUBLE, 0.25) AS p25, quantile_cont(num_distinct_items::DOUBLE, 0.5) AS p50, quantile_cont(num_distinct_items::DOUBLE, 0.75) AS p75, max(num_distinct_items)::DOUBLE AS max FROM dd
UNION ALL
SELECT 'min_item_price' AS column_name, count(min_item_price) AS n, avg(min_item_price) AS mean, CASE WHEN count(min_item_price) >= 2 THEN stddev_samp(min_item_price) END AS std, min(min_item_price)::DOUBLE AS min, quantile_cont(min_item_price::DOUBLE, 0.25) AS p25, quantile_cont(min_item_price::DOUBLE, 0.5) AS p50, quantile_cont(min_item_price::DOUBLE, 0.75) AS p75, max(min_item_price)::DOUBLE AS max FROM dd
UNION ALL
SELECT 'max_item_price' AS column_name, count(max_item_price) AS n, avg(max_item_price) AS mean, CASE WHEN count(max_item_price) >= 2 THEN stddev_samp(max_item_price) END AS std, min(max_item_price)::DOUBLE AS min, quantile_cont(max_item_price::DOUBLE, 0.25) AS p25, quantile_cont(max_item_price::DOUBLE, 0.5) AS p50, quantile_cont(max_item_price::DOUBLE, 0.75) AS p75, max(max_item_price)::DOUBLE AS max FROM dd
UNION ALL
SELECT 'total_onshift_dashers' AS column_name, count(total_onshift_dashers) AS n, avg(total_onshift_dashers) AS mean, CASE WHEN count(total_onshift_dashers) >= 2 THEN stddev_samp(total_onshift_dashers) END AS std, min(total_onshift_dashers)::DOUBLE AS min, quantile_cont(total_onshift_dashers::DOUBLE, 0.25) AS p25, quantile_cont(total_onshift_dashers::DOUBLE, 0.5) AS p50, quantile_cont(total_onshift_dashers::DOUBLE, 0.75) AS p75, max(total_onshift_dashers)::DOUBLE AS max FROM dd
UNION ALL
SELECT 'total_busy_dashers' AS column_name, count(total_busy_dashers) AS n, avg(total_busy_dashers) AS mean, CASE WHEN count(total_busy_dashers) >= 2 THEN stddev_samp(total_busy_dashers) END AS std, min(total_busy_dashers)::DOUBLE AS min, quantile_cont(total_busy_dashers::DOUBLE, 0.25) AS p25, quantile_cont(total_busy_dashers::DOUBLE, 0.5) AS p50, quantile_cont(total_busy_dashers::DOUBLE, 0.75) AS p75, max(total_busy_dashers)::DOUBLE AS max FROM dd
UNION ALL
SELECT 'total_outstanding_orders' AS column_name, count(total_outstanding_orders) AS n, avg(total_outstanding_orders) AS mean, CASE WHEN count(total_outstanding_orders) >= 2 THEN stddev_samp(total_outstanding_orders) END AS std, min(total_outstanding_orders)::DOUBLE AS min, quantile_cont(total_outstanding_orders::DOUBLE, 0.25) AS p25, quantile_cont(total_outstanding_orders::DOUBLE, 0.5) AS p50, quantile_cont(total_outstanding_orders::DOUBLE, 0.75) AS p75, max(total_outstanding_orders)::DOUBLE AS max FROM dd
UNION ALL
SELECT 'estimated_order_place_duration' AS column_name, count(estimated_order_place_duration) AS n, avg(estimated_order_place_duration) AS mean, CASE WHEN count(estimated_order_place_duration) >= 2 THEN stddev_samp(estimated_order_place_duration) END AS std, min(estimated_order_place_duration)::DOUBLE AS min, quantile_cont(estimated_order_place_duration::DOUBLE, 0.25) AS p25, quantile_cont(estimated_order_place_duration::DOUBLE, 0.5) AS p50, quantile_cont(estimated_order_place_duration::DOUBLE, 0.75) AS p75, max(estimated_order_place_duration)::DOUBLE AS max FROM dd
UNION ALL
SELECT 'estimated_store_to_consumer_driving_duration' AS column_name, count(estimated_store_to_consumer_driving_duration) AS n, avg(estimated_store_to_consumer_driving_duration) AS mean, CASE WHEN count(estimated_store_to_consumer_driving_duration) >= 2 THEN stddev_samp(estimated_store_to_consumer_driving_duration) END AS std, min(estimated_store_to_consumer_driving_duration)::DOUBLE AS min, quantile_cont(estimated_store_to_consumer_driving_duration::DOUBLE, 0.25) AS p25, quantile_cont(estimated_store_to_consumer_driving_duration::DOUBLE, 0.5) AS p50, quantile_cont(estimated_store_to_consumer_driving_duration::DOUBLE, 0.75) AS p75, max(estimated_store_to_consumer_driving_duration)::DOUBLE AS max FROM dd
