-- Confusion counts and ratios of the resolution-time stand-in scores.
WITH s AS (
    SELECT escalation_flag AS label,
           CASE WHEN CASE WHEN resolution_time_days IS NULL THEN 0 ELSE least(resolution_time_days / 25, 1) END >= 0.2 THEN 1 ELSE 0 END AS pred
    FROM clean_complaints
), c AS (
    SELECT count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp, count(*) FILTER (WHERE label <> 1 AND pred = 1) AS fp,
           count(*) FILTER (WHERE label = 1 AND pred = 0) AS fn, count(*) FILTER (WHERE label <> 1 AND pred = 0) AS tn
    FROM s
)
SELECT tp, fp, fn, tn,
       floor(coalesce(tp / nullif(tp + fp, 0), 0.0) * 10000 + 0.5 + 1e-9) / 10000 AS precision,
       floor(coalesce(tp / nullif(tp + fn, 0), 0.0) * 10000 + 0.5 + 1e-9) / 10000 AS recall,
       floor(coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) * 10000 + 0.5 + 1e-9) / 10000 AS f1
FROM c
