-- Rows in the trailing ten-order frame of the market.
WITH dd AS (SELECT DISTINCT * FROM deliveries WHERE market_id IS NOT NULL AND created_at IS NOT NULL)
SELECT delivery_id, (count(*) OVER (PARTITION BY market_id ORDER BY created_at, delivery_id
                                    ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))::DOUBLE AS load_recent_order_count
FROM dd
