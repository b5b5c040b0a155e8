-- Headline KPIs over the clean table.
WITH k AS (
    SELECT count(*) AS total_complaints, count(DISTINCT customer_id) AS unique_customers,
           avg(escalation_flag) * 100 AS e, avg(resolution_time_days) AS a, median(resolution_time_days) AS md,
           avg(sla_breach_flag) * 100 AS b, avg(satisfaction_score) AS s, avg(repeat_complaint_flag) * 100 AS r
    FROM clean_complaints
)
SELECT total_complaints, unique_customers,
       sign(e) * floor(abs(e) * 100.0 + 0.5 + 1e-9) / 100.0 AS escalation_rate_pct,
       sign(a) * floor(abs(a) * 100.0 + 0.5 + 1e-9) / 100.0 AS avg_resolution_days,
       sign(md) * floor(abs(md) * 100.0 + 0.5 + 1e-9) / 100.0 AS median_resolution_days,
       sign(b) * floor(abs(b) * 100.0 + 0.5 + 1e-9) / 100.0 AS sla_breach_rate_pct,
       sign(s) * floor(abs(s) * 100.0 + 0.5 + 1e-9) / 100.0 AS avg_satisfaction,
       sign(r) * floor(abs(r) * 100.0 + 0.5 + 1e-9) / 100.0 AS repeat_rate_pct
FROM k
