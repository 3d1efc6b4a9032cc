-- NULL count per raw column (repeated rows included), columns without NULLs omitted.
WITH u AS (UNPIVOT (SELECT
    count_if(delivery_id IS NULL) AS delivery_id, count_if(market_id IS NULL) AS market_id,
    count_if(created_at IS NULL) AS created_at, count_if(actual_delivery_time IS NULL) AS actual_delivery_time,
    count_if(store_id IS NULL) AS store_id, count_if(store_primary_category IS NULL) AS store_primary_category,
    count_if(order_protocol IS NULL) AS order_protocol, count_if(total_items IS NULL) AS total_items,
    count_if(subtotal IS NULL) AS subtotal, count_if(num_distinct_items IS NULL) AS num_distinct_items,
    count_if(min_item_price IS NULL) AS min_item_price, count_if(max_item_price IS NULL) AS max_item_price,
    count_if(total_onshift_dashers IS NULL) AS total_onshift_dashers,
    count_if(total_busy_dashers IS NULL) AS total_busy_dashers,
    count_if(total_outstanding_orders IS NULL) AS total_outstanding_orders,
    count_if(estimated_order_place_duration IS NULL) AS estimated_order_place_duration,
    count_if(estimated_store_to_consumer_driving_duration IS NULL) AS estimated_store_to_consumer_driving_duration
  FROM deliveries) ON COLUMNS(*) INTO NAME column_name VALUE n_missing)
SELECT column_name, n_missing::BIGINT AS n_missing FROM u WHERE n_missing > 0
