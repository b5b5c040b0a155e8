-- Count, share and outcomes per severity level.
WITH g AS (
    SELECT severity_level, count(*) AS total_complaints, avg(resolution_time_days) AS a,
           CAST(sum(escalation_flag) AS BIGINT) AS total_escalations,
           CAST(sum(sla_breach_flag) AS BIGINT) AS total_sla_breaches, avg(satisfaction_score) AS s
    FROM fact_complaints GROUP BY severity_level
), t AS (SELECT *, total_complaints * 100.0 / sum(total_complaints) OVER () AS share FROM g)
SELECT severity_level, total_complaints,
       sign(share) * floor(abs(share) * 100.0 + 0.5 + 1e-9) / 100.0 AS percentage_of_total,
       sign(a) * floor(abs(a) * 100.0 + 0.5 + 1e-9) / 100.0 AS avg_resolution_days,
       total_escalations, total_sla_breaches,
       sign(s) * floor(abs(s) * 100.0 + 0.5 + 1e-9) / 100.0 AS avg_csat
FROM t
