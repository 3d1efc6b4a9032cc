-- Rows per split when deliveries are cut at the 0.85 quantile of the order time.
WITH dd AS (SELECT DISTINCT * FROM deliveries WHERE created_at IS NOT NULL),
c AS (SELECT quantile_cont(epoch_us(created_at)::DOUBLE, 0.85) AS c FROM dd)
SELECT CASE WHEN epoch_us(created_at) >= c THEN 'test' ELSE 'train' END AS dataset_split, count(*) AS n_rows
FROM dd, c GROUP BY 1
