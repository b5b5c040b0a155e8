-- The 20 customers with most complaints, then highest spend.
WITH t AS (
    SELECT customer_id, count(*) AS n, CAST(sum(repeat_complaint_flag) AS BIGINT) AS r,
           CAST(sum(escalation_flag) AS BIGINT) AS e, avg(resolution_time_days) AS a, avg(satisfaction_score) AS s
    FROM fact_complaints GROUP BY customer_id
)
SELECT t.customer_id, c.customer_segment, c.account_tenure_months, c.monthly_spend, t.n AS total_complaints_filed,
       t.r AS repeat_complaint_count, t.e AS total_escalations,
       sign(t.a) * floor(abs(t.a) * 100.0 + 0.5 + 1e-9) / 100.0 AS avg_resolution_time_days,
       sign(t.s) * floor(abs(t.s) * 100.0 + 0.5 + 1e-9) / 100.0 AS avg_csat_score
FROM t JOIN dim_customer c ON t.customer_id = c.customer_id
ORDER BY t.n DESC, c.monthly_spend DESC NULLS LAST, t.customer_id LIMIT 20
