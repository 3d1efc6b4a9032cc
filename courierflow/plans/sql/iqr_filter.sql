-- Item counts within max(p25 - 15 IQR, 0) .. p75 + 15 IQR.
WITH dd AS (SELECT DISTINCT * FROM deliveries),
q AS (SELECT quantile_cont(total_items, 0.25) AS p25, quantile_cont(total_items, 0.75) AS p75 FROM dd),
b AS (SELECT greatest(p25 - 15 * (p75 - p25), 0)::DOUBLE AS lower_bound, (p75 + 15 * (p75 - p25))::DOUBLE AS upper_bound FROM q)
SELECT delivery_id, total_items, lower_bound, upper_bound FROM dd, b
WHERE total_items >= lower_bound AND total_items <= upper_bound
