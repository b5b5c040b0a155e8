-- Gap distribution between consecutive complaints per customer with two or more.
WITH g AS (
    SELECT customer_id,
           date_diff('second', lag(complaint_date) OVER (PARTITION BY customer_id ORDER BY complaint_date, complaint_id), complaint_date) AS s
    FROM clean_complaints
), a AS (
    SELECT customer_id, count(*) AS complaints, min(s) / 86400.0 AS mn, avg(s) / 86400.0 AS av, max(s) / 86400.0 AS mx,
           count(*) FILTER (WHERE floor(s / 86400) <= 90) AS gaps_within_90
    FROM g GROUP BY customer_id HAVING count(*) >= 2
)
SELECT customer_id, complaints, sign(mn) * floor(abs(mn) * 100.0 + 0.5 + 1e-9) / 100.0 AS min_gap_days,
       sign(av) * floor(abs(av) * 100.0 + 0.5 + 1e-9) / 100.0 AS avg_gap_days,
       sign(mx) * floor(abs(mx) * 100.0 + 0.5 + 1e-9) / 100.0 AS max_gap_days, gaps_within_90
FROM a
