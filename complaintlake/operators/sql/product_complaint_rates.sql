-- Volume, customers, duration, breaches and rates per product and sub-product.
WITH g AS (
    SELECT p.product_name, p.sub_product_name, count(*) AS total_complaints,
           count(DISTINCT f.customer_id) AS impacted_customers, avg(f.resolution_time_days) AS a,
           CAST(sum(f.sla_breach_flag) AS BIGINT) AS total_sla_breaches,
           sum(f.sla_breach_flag) * 100.0 / count(*) AS b, sum(f.escalation_flag) * 100.0 / count(*) AS e,
           avg(f.satisfaction_score) AS s
    FROM fact_complaints f JOIN dim_product p ON f.product_id = p.product_id GROUP BY 1, 2
)
SELECT product_name, sub_product_name, total_complaints, impacted_customers,
       sign(a) * floor(abs(a) * 100.0 + 0.5 + 1e-9) / 100.0 AS avg_resolution_time_days, total_sla_breaches,
       sign(b) * floor(abs(b) * 100.0 + 0.5 + 1e-9) / 100.0 AS sla_breach_pct,
       sign(e) * floor(abs(e) * 100.0 + 0.5 + 1e-9) / 100.0 AS escalation_rate_pct,
       sign(s) * floor(abs(s) * 100.0 + 0.5 + 1e-9) / 100.0 AS avg_satisfaction_csat
FROM g
