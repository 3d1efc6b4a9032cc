-- Deliveries with both an order time and a delivery time.
SELECT DISTINCT delivery_id, created_at, actual_delivery_time FROM deliveries
WHERE created_at IS NOT NULL AND actual_delivery_time IS NOT NULL
