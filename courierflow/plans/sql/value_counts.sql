-- Deliveries per order protocol, NULL as its own value.
SELECT order_protocol, count(*) AS n FROM (SELECT DISTINCT * FROM deliveries) GROUP BY 1
