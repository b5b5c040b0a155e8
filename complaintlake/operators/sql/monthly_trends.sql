-- Monthly volume, distinct customers, growth over the previous observed month, duration and escalation rate.
WITH m AS (
    SELECT strftime(complaint_date, '%Y-%m') AS year_month, count(*) AS total_complaints,
           count(DISTINCT customer_id) AS unique_customers, avg(resolution_time_days) AS avg_res,
           sum(escalation_flag) * 100.0 / count(*) AS esc
    FROM fact_complaints GROUP BY 1
), l AS (SELECT *, lag(total_complaints) OVER (ORDER BY year_month) AS prev_month_complaints FROM m)
SELECT year_month, total_complaints, unique_customers, prev_month_complaints,
       sign((total_complaints - prev_month_complaints) * 100.0 / prev_month_complaints) * floor(abs((total_complaints - prev_month_complaints) * 100.0 / prev_month_complaints) * 100.0 + 0.5 + 1e-9) / 100.0 AS mom_growth_pct,
       sign(avg_res) * floor(abs(avg_res) * 100.0 + 0.5 + 1e-9) / 100.0 AS avg_resolution_days,
       sign(esc) * floor(abs(esc) * 100.0 + 0.5 + 1e-9) / 100.0 AS escalation_rate_pct
FROM l
