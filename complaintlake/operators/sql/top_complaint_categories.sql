-- The 15 most frequent (issue, sub-issue) pairs with their share of all complaints.
WITH g AS (
    SELECT p.issue_category, p.sub_issue, count(*) AS complaint_count,
           CAST(sum(f.escalation_flag) AS BIGINT) AS total_escalations,
           avg(f.resolution_time_days) AS a, avg(f.satisfaction_score) AS s
    FROM fact_complaints f JOIN dim_product p ON f.product_id = p.product_id GROUP BY 1, 2
), t AS (SELECT *, complaint_count * 100.0 / sum(complaint_count) OVER () AS share FROM g)
SELECT issue_category, sub_issue, complaint_count,
       sign(share) * floor(abs(share) * 100.0 + 0.5 + 1e-9) / 100.0 AS share_of_total_pct, total_escalations,
       sign(a) * floor(abs(a) * 100.0 + 0.5 + 1e-9) / 100.0 AS avg_resolution_days,
       sign(s) * floor(abs(s) * 100.0 + 0.5 + 1e-9) / 100.0 AS avg_csat
FROM t ORDER BY complaint_count DESC, issue_category, sub_issue LIMIT 15
