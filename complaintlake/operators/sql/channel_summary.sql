-- Per-channel complaints, escalations, mean duration and escalation rate, unrounded.
SELECT complaint_channel, count(*) AS complaints, CAST(sum(escalation_flag) AS BIGINT) AS escalations,
       avg(resolution_time_days) AS avg_resolution_days, sum(escalation_flag) * 100.0 / count(*) AS escalation_rate_pct
FROM clean_complaints WHERE complaint_channel IS NOT NULL GROUP BY complaint_channel
