-- Quartile bins with distinct interpolated edges; label = interior edges strictly below the value.
WITH dd AS (SELECT DISTINCT * FROM deliveries),
e AS (SELECT list_distinct([quantile_cont(subtotal, 0.0), quantile_cont(subtotal, 0.25), quantile_cont(subtotal, 0.5),
                            quantile_cont(subtotal, 0.75), quantile_cont(subtotal, 1.0)]) AS es,
             list_distinct([quantile_cont(num_distinct_items, 0.0), quantile_cont(num_distinct_items, 0.25),
                            quantile_cont(num_distinct_items, 0.5), quantile_cont(num_distinct_items, 0.75),
                            quantile_cont(num_distinct_items, 1.0)]) AS ed FROM dd),
s AS (SELECT list_sort(es) AS es, list_sort(ed) AS ed FROM e)
SELECT delivery_id,
  CASE WHEN subtotal IS NULL THEN NULL ELSE
    len(list_filter(es[2:len(es) - 1], lambda x: x < subtotal)) END::INTEGER AS order_subtotal_bucket,
  CASE WHEN num_distinct_items IS NULL THEN NULL ELSE
    len(list_filter(ed[2:len(ed) - 1], lambda x: x < num_distinct_items)) END::INTEGER AS order_distinct_items_bucket
FROM dd, s
