-- Rule-based customer labels; the 25 customers with the highest spend.
WITH t AS (
    SELECT customer_id, count(*) AS n, CAST(sum(escalation_flag) AS BIGINT) AS e, avg(satisfaction_score) AS s
    FROM fact_complaints GROUP BY customer_id
)
SELECT t.customer_id, c.customer_segment, c.monthly_spend, c.account_tenure_months, t.n AS complaint_count,
       t.e AS escalation_count, sign(t.s) * floor(abs(t.s) * 100.0 + 0.5 + 1e-9) / 100.0 AS avg_csat,
       CASE WHEN c.monthly_spend >= 5000 AND t.s <= 2.5 THEN 'High-Value Dissatisfied (At-Risk)'
            WHEN t.n >= 3 THEN 'Frequent Complainant'
            WHEN t.e >= 1 AND c.monthly_spend >= 3000 THEN 'Escalated Premium Customer'
            WHEN c.account_tenure_months <= 12 THEN 'New Customer Onboarding Issue'
            ELSE 'Standard Low-Risk Complainant' END AS behavioral_segment
FROM t JOIN dim_customer c ON t.customer_id = c.customer_id
ORDER BY c.monthly_spend DESC NULLS LAST, t.n DESC, t.customer_id LIMIT 25
