-- Products (total_items x busy ratio) and (hour sine x demand-supply ratio).
WITH dd AS (SELECT DISTINCT * FROM deliveries),
c AS (SELECT delivery_id, total_items,
        CASE WHEN total_onshift_dashers < 0 THEN 0 ELSE total_onshift_dashers END AS o,
        CASE WHEN total_busy_dashers < 0 THEN 0 ELSE total_busy_dashers END AS b,
        CASE WHEN total_outstanding_orders < 0 THEN 0 ELSE total_outstanding_orders END AS q,
        hour((created_at AT TIME ZONE 'UTC') AT TIME ZONE 'US/Pacific') AS h FROM dd)
SELECT delivery_id,
  total_items::DOUBLE * coalesce(CASE WHEN o <> 0 THEN b / o END, 0)
    AS interaction__order_total_items__x__load_busy_ratio,
  sin(2 * pi() * h / 24) * coalesce(CASE WHEN o <> 0 THEN q / o END, 0)
    AS interaction__time_hour_sin__x__load_demand_supply_ratio
FROM c
