-- Month-over-month change in rounded mean duration and in escalations.
WITH m AS (
    SELECT strftime(complaint_date, '%Y-%m') AS year_month, count(*) AS total_complaints,
           sign(avg(resolution_time_days)) * floor(abs(avg(resolution_time_days)) * 100.0 + 0.5 + 1e-9) / 100.0 AS avg_res_days,
           CAST(sum(escalation_flag) AS BIGINT) AS escalations
    FROM fact_complaints GROUP BY 1
), l AS (
    SELECT *, lag(avg_res_days) OVER (ORDER BY year_month) AS prev_month_avg_res_days,
           lag(escalations) OVER (ORDER BY year_month) AS prev_month_escalations FROM m
)
SELECT year_month, total_complaints, avg_res_days, prev_month_avg_res_days,
       sign(avg_res_days - prev_month_avg_res_days) * floor(abs(avg_res_days - prev_month_avg_res_days) * 100.0 + 0.5 + 1e-9) / 100.0 AS res_time_change_days,
       escalations, prev_month_escalations, escalations - prev_month_escalations AS escalation_count_change
FROM l
