-- Stores ranked by smoothed lateness against the baseline prediction, with corrected delivery times.
WITH u AS (SELECT delivery_id, arg_max(actual_delivery_time, (updated_at, update_id)) AS fixed
           FROM delivery_updates WHERE actual_delivery_time IS NOT NULL GROUP BY 1),
d AS (SELECT delivery_id, store_id, (epoch_us(coalesce(fixed, actual_delivery_time)) - epoch_us(created_at)) / 1e6 AS seconds
      FROM (SELECT DISTINCT * FROM deliveries) LEFT JOIN u USING (delivery_id)),
v AS (SELECT * FROM d WHERE seconds >= 0),
q AS (SELECT quantile_cont(seconds, 0.25) AS p25, quantile_cont(seconds, 0.75) AS p75 FROM v),
k AS (SELECT v.* FROM v, q WHERE seconds BETWEEN greatest(p25 - 3 * (p75 - p25), 0) AND p75 + 3 * (p75 - p25)),
s AS (SELECT delivery_id, pred_baseline FROM model_scores
      QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY scored_at DESC, score_id DESC) = 1),
r AS (SELECT store_id, seconds, greatest(seconds - pred_baseline, 0) AS late FROM k JOIN s USING (delivery_id) WHERE pred_baseline IS NOT NULL),
t AS (SELECT store_id, count(*) AS n_orders, avg(seconds) AS mean_seconds, avg(late) AS mean_lateness FROM r GROUP BY 1),
p AS (SELECT *, (n_orders * mean_lateness + 10 * (SELECT avg(late) FROM r)) / (n_orders + 10) AS lateness_score FROM t)
SELECT *, row_number() OVER (ORDER BY lateness_score DESC, store_id) AS rank FROM p
