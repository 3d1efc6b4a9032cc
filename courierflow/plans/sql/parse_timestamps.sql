-- Strictly parsed export timestamps: YYYY-MM-DD, space or T, HH:MM:SS, optional fraction; else NULL.
SELECT line_no,
  CASE WHEN regexp_full_match(trim(created_at), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
       THEN TRY_CAST(replace(trim(created_at), 'T', ' ') AS TIMESTAMP) END AS created_at,
  CASE WHEN regexp_full_match(trim(actual_delivery_time), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
       THEN TRY_CAST(replace(trim(actual_delivery_time), 'T', ' ') AS TIMESTAMP) END AS actual_delivery_time
FROM delivery_export
