-- Order protocol with NULL replaced by 'unknown'.
SELECT DISTINCT delivery_id, coalesce(order_protocol, 'unknown') AS order_protocol FROM deliveries
