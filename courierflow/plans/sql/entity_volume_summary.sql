-- Number of stores and the distribution of their distinct-delivery counts.
WITH v AS (SELECT store_id, count(DISTINCT delivery_id) AS v FROM deliveries GROUP BY 1)
SELECT count(*) AS n_stores, avg(v) AS mean, stddev_samp(v) AS std, min(v)::DOUBLE AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v)::DOUBLE AS max
FROM v
