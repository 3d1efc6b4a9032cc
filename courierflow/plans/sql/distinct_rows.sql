-- Distinct rounded (sin, cos) pairs of the US/Pacific hour and weekday that occur.
WITH l AS (SELECT (created_at AT TIME ZONE 'UTC') AT TIME ZONE 'US/Pacific' AS t FROM deliveries WHERE created_at IS NOT NULL)
SELECT DISTINCT 'hour' AS kind, round(sin(2 * pi() * hour(t) / 24), 6) AS sin_value, round(cos(2 * pi() * hour(t) / 24), 6) AS cos_value FROM l
UNION
SELECT DISTINCT 'dow', round(sin(2 * pi() * (isodow(t) - 1) / 7), 6), round(cos(2 * pi() * (isodow(t) - 1) / 7), 6) FROM l
