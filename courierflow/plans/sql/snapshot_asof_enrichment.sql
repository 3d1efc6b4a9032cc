-- Latest snapshot of the delivery's market with observed_at in [created_at - 15 min, created_at] (ties: largest id).
WITH dd AS (SELECT DISTINCT delivery_id, market_id, created_at FROM deliveries),
s AS (SELECT DISTINCT * FROM market_snapshots WHERE market_id IS NOT NULL),
m AS (SELECT d.delivery_id, arg_max(s.snapshot_id, (s.observed_at, s.snapshot_id)) AS sid
      FROM dd AS d JOIN s ON s.market_id = d.market_id
       AND s.observed_at BETWEEN d.created_at - INTERVAL 15 MINUTE AND d.created_at
      GROUP BY 1)
SELECT d.delivery_id, s.snapshot_id,
  date_diff('microsecond', s.observed_at, d.created_at) / 1e6 AS lag_seconds,
  s.total_onshift_dashers AS snap_onshift, s.total_busy_dashers AS snap_busy, s.total_outstanding_orders AS snap_outstanding
FROM dd AS d LEFT JOIN m USING (delivery_id) LEFT JOIN s ON s.snapshot_id = m.sid
