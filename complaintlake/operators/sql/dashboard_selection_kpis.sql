-- Headline KPIs per saved selection; 0 and 0.0 without matches.
WITH m AS (
    SELECT s.selection_id, c.*
    FROM clean_complaints c JOIN dashboard_selections s
      ON CAST(c.complaint_date AS DATE) BETWEEN s.start_date AND coalesce(s.end_date, s.start_date)
    WHERE list_contains(s.products, c.product) AND list_contains(s.channels, c.complaint_channel)
      AND list_contains(s.segments, c.customer_segment) AND list_contains(s.severities, c.severity_level)
), k AS (
    SELECT selection_id, count(*) AS complaints, count(DISTINCT customer_id) AS customers,
           avg(escalation_flag) * 100 AS e, avg(resolution_time_days) AS a, median(resolution_time_days) AS md,
           avg(sla_breach_flag) * 100 AS b, avg(satisfaction_score) AS s, avg(repeat_complaint_flag) * 100 AS r
    FROM m GROUP BY selection_id
)
SELECT d.selection_id, coalesce(k.complaints, 0) AS complaints, coalesce(k.customers, 0) AS customers,
       coalesce(sign(e) * floor(abs(e) * 100.0 + 0.5 + 1e-9) / 100.0, 0.0) AS escalation_pct,
       coalesce(sign(a) * floor(abs(a) * 100.0 + 0.5 + 1e-9) / 100.0, 0.0) AS avg_resolution_days,
       coalesce(sign(md) * floor(abs(md) * 100.0 + 0.5 + 1e-9) / 100.0, 0.0) AS median_resolution_days,
       coalesce(sign(b) * floor(abs(b) * 100.0 + 0.5 + 1e-9) / 100.0, 0.0) AS sla_breach_pct,
       coalesce(sign(s) * floor(abs(s) * 100.0 + 0.5 + 1e-9) / 100.0, 0.0) AS avg_satisfaction,
       coalesce(sign(r) * floor(abs(r) * 100.0 + 0.5 + 1e-9) / 100.0, 0.0) AS repeat_pct
FROM dashboard_selections d LEFT JOIN k ON d.selection_id = k.selection_id
