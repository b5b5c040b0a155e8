-- Top three issues per product by count, ties by issue name.
WITH g AS (
    SELECT p.product_name, p.issue_category, count(*) AS complaint_count,
           CAST(sum(f.escalation_flag) AS BIGINT) AS total_escalations, avg(f.resolution_time_days) AS a
    FROM fact_complaints f JOIN dim_product p ON f.product_id = p.product_id GROUP BY 1, 2
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY product_name ORDER BY complaint_count DESC, issue_category) AS INTEGER) AS category_rank
    FROM g
)
SELECT product_name, category_rank, issue_category, complaint_count, total_escalations,
       sign(a) * floor(abs(a) * 100.0 + 0.5 + 1e-9) / 100.0 AS avg_resolution_days
FROM r WHERE category_rank <= 3
