-- Per-product complaints, escalations, means and escalation rate, unrounded.
SELECT product, count(*) AS complaints, CAST(sum(escalation_flag) AS BIGINT) AS escalations,
       avg(resolution_time_days) AS avg_resolution_days, avg(satisfaction_score) AS avg_satisfaction,
       sum(escalation_flag) * 100.0 / count(*) AS escalation_rate_pct
FROM clean_complaints WHERE product IS NOT NULL GROUP BY product
