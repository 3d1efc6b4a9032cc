-- Current score row per delivery (latest scored_at, ties larger score_id), predictions in sorted model order.
SELECT delivery_id, split, pred_baseline, pred_long, pred_medium, pred_short
FROM (SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY scored_at DESC, score_id DESC) AS rn FROM model_scores)
WHERE rn = 1
