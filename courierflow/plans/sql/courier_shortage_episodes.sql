-- Runs of snapshots with more open orders than couriers, and the mean delay of orders placed during each.
WITH s AS (SELECT DISTINCT ON (snapshot_id) snapshot_id, market_id, observed_at,
             greatest(total_outstanding_orders, 0) - greatest(total_onshift_dashers, 0) AS shortfall
           FROM market_snapshots
           WHERE market_id IS NOT NULL AND total_onshift_dashers IS NOT NULL AND total_outstanding_orders IS NOT NULL),
f AS (SELECT *, lead(observed_at) OVER w AS next_at,
        row_number() OVER w - row_number() OVER (PARTITION BY market_id, shortfall > 0 ORDER BY observed_at, snapshot_id) AS run
      FROM s WINDOW w AS (PARTITION BY market_id ORDER BY observed_at, snapshot_id)),
e AS (SELECT arg_min(snapshot_id, (observed_at, snapshot_id)) AS first_snapshot_id, market_id, min(observed_at) AS started_at,
        coalesce(arg_max(coalesce(next_at, observed_at), (observed_at, snapshot_id)), max(observed_at)) AS ended_at,
        count(*) AS n_snapshots, max(shortfall) AS largest_shortfall
      FROM f WHERE shortfall > 0 GROUP BY market_id, run),
c AS (SELECT delivery_id, market_id, created_at, target_seconds FROM ({clean_deliveries}
)),
o AS (SELECT c.*, e.first_snapshot_id FROM c LEFT JOIN e
      ON c.market_id = e.market_id AND c.created_at >= e.started_at AND c.created_at < e.ended_at),
d AS (SELECT first_snapshot_id, count(*) AS n_orders, avg(target_seconds) AS mean FROM o WHERE first_snapshot_id IS NOT NULL GROUP BY 1),
u AS (SELECT market_id, avg(target_seconds) AS usual FROM o WHERE first_snapshot_id IS NULL GROUP BY 1)
SELECT e.*, coalesce(n_orders, 0) AS n_orders, mean - usual AS extra_seconds
FROM e LEFT JOIN d USING (first_snapshot_id) LEFT JOIN u USING (market_id)
