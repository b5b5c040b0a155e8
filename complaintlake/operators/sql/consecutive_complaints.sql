-- A customer's consecutive complaints at most 60 days apart; the 20 closest pairs.
WITH p AS (
    SELECT complaint_id, customer_id, complaint_date, product_id,
           lag(complaint_id) OVER w AS prev_complaint_id, lag(complaint_date) OVER w AS prev_complaint_date
    FROM fact_complaints WINDOW w AS (PARTITION BY customer_id ORDER BY complaint_date, complaint_id)
), g AS (
    SELECT *, date_diff('second', prev_complaint_date, complaint_date) / 86400.0 AS gap FROM p
    WHERE prev_complaint_date IS NOT NULL
)
SELECT g.complaint_id, g.customer_id, g.complaint_date, g.prev_complaint_id, g.prev_complaint_date,
       sign(g.gap) * floor(abs(g.gap) * 10.0 + 0.5 + 1e-9) / 10.0 AS days_between_complaints,
       d.product_name, d.issue_category
FROM g JOIN dim_product d ON g.product_id = d.product_id
WHERE g.gap <= 60.0
ORDER BY days_between_complaints, g.complaint_id LIMIT 20
