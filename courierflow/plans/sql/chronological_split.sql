-- Train / valid / test by the interpolated 0.70 and 0.85 quantiles of the order time in microseconds.
WITH dd AS (SELECT DISTINCT * FROM deliveries WHERE created_at IS NOT NULL),
u AS (SELECT delivery_id, epoch_us(created_at)::DOUBLE AS us FROM dd),
c AS (SELECT quantile_cont(us, 0.70) AS c1, quantile_cont(us, 0.85) AS c2 FROM u)
SELECT delivery_id, CASE WHEN us < c1 THEN 'train' WHEN us < c2 THEN 'valid' ELSE 'test' END AS split
FROM u, c
