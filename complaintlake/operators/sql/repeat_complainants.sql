-- Customers with two or more complaints, one row per region, each with the customer's full totals.
WITH t AS (
    SELECT customer_id, count(*) AS n, CAST(sum(escalation_flag) AS BIGINT) AS e,
           CAST(sum(sla_breach_flag) AS BIGINT) AS b, avg(resolution_time_days) AS a, avg(satisfaction_score) AS s
    FROM fact_complaints GROUP BY customer_id HAVING count(*) >= 2
), r AS (
    SELECT DISTINCT f.customer_id, g.region_name FROM fact_complaints f
    JOIN dim_geography g ON f.geography_id = g.geography_id
)
SELECT t.customer_id, r.region_name AS geography_region, c.customer_segment, c.account_tenure_months,
       c.monthly_spend, t.n AS complaint_count, t.e AS total_escalated_complaints, t.b AS total_sla_breaches,
       sign(t.a) * floor(abs(t.a) * 100.0 + 0.5 + 1e-9) / 100.0 AS avg_resolution_days,
       sign(t.s) * floor(abs(t.s) * 100.0 + 0.5 + 1e-9) / 100.0 AS avg_csat_score
FROM t JOIN r ON t.customer_id = r.customer_id JOIN dim_customer c ON t.customer_id = c.customer_id
