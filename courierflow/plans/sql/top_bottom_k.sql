-- Ten highest- and ten lowest-volume stores, ties to the smaller store_id.
WITH dd AS (SELECT DISTINCT * FROM deliveries),
v AS (SELECT store_id, count(DISTINCT delivery_id) AS n_orders FROM dd GROUP BY 1),
r AS (SELECT store_id, n_orders,
        row_number() OVER (ORDER BY n_orders DESC, store_id) AS rt,
        row_number() OVER (ORDER BY n_orders ASC, store_id) AS rb FROM v)
SELECT 'top' AS "end", rt::INTEGER AS rank, store_id, n_orders FROM r WHERE rt <= 10
UNION ALL
SELECT 'bottom' AS "end", rb::INTEGER AS rank, store_id, n_orders FROM r WHERE rb <= 10
