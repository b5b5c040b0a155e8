-- Handling measures per team and channel.
WITH g AS (
    SELECT f.agent_team, c.channel_name, count(*) AS total_handled, avg(f.resolution_time_days) AS a,
           CAST(sum(f.sla_breach_flag) AS BIGINT) AS sla_breaches, sum(f.sla_breach_flag) * 100.0 / count(*) AS b,
           CAST(sum(f.escalation_flag) AS BIGINT) AS escalations, sum(f.escalation_flag) * 100.0 / count(*) AS e,
           avg(f.satisfaction_score) AS s
    FROM fact_complaints f JOIN dim_channel c ON f.channel_id = c.channel_id GROUP BY 1, 2
)
SELECT agent_team, channel_name, total_handled,
       sign(a) * floor(abs(a) * 100.0 + 0.5 + 1e-9) / 100.0 AS avg_resolution_time_days, sla_breaches,
       sign(b) * floor(abs(b) * 100.0 + 0.5 + 1e-9) / 100.0 AS sla_breach_rate_pct, escalations,
       sign(e) * floor(abs(e) * 100.0 + 0.5 + 1e-9) / 100.0 AS escalation_rate_pct,
       sign(s) * floor(abs(s) * 100.0 + 0.5 + 1e-9) / 100.0 AS average_csat
FROM g
