-- Days far from the centred 29-observed-day rolling mean (population variance, floor 0.001).
WITH d AS (SELECT CAST(complaint_date AS DATE) AS comp_date, count(*) AS daily_count FROM fact_complaints GROUP BY 1),
s AS (
    SELECT *, avg(daily_count) OVER w AS m, var_pop(daily_count) OVER w AS v
    FROM d WINDOW w AS (ORDER BY comp_date ROWS BETWEEN 14 PRECEDING AND 14 FOLLOWING)
), z AS (
    SELECT *, sqrt(CASE WHEN v <= 0 THEN 0.001 ELSE v END) AS sd FROM s
), r AS (
    SELECT comp_date, daily_count, sign(m) * floor(abs(m) * 100.0 + 0.5 + 1e-9) / 100.0 AS rolling_mean_30d,
           sign(sd) * floor(abs(sd) * 100.0 + 0.5 + 1e-9) / 100.0 AS rolling_std,
           sign((daily_count - m) / sd) * floor(abs((daily_count - m) / sd) * 100.0 + 0.5 + 1e-9) / 100.0 AS z_score
    FROM z
)
SELECT *, CASE WHEN z_score >= 2 THEN 'ANOMALY_HIGH_SPIKE' WHEN z_score <= -2 THEN 'ANOMALY_LOW_DROP' ELSE 'NORMAL' END AS anomaly_flag
FROM r WHERE abs(z_score) >= 1.8
