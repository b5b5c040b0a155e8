-- Issue by escalation counts over the full cross product, zero cells included.
WITH i AS (SELECT DISTINCT issue FROM clean_complaints WHERE issue IS NOT NULL),
e AS (SELECT DISTINCT escalation_flag FROM clean_complaints),
g AS (SELECT issue, escalation_flag, count(*) AS n FROM clean_complaints WHERE issue IS NOT NULL GROUP BY 1, 2)
SELECT i.issue, e.escalation_flag, CAST(coalesce(g.n, 0) AS BIGINT) AS complaints
FROM i CROSS JOIN e LEFT JOIN g ON g.issue = i.issue AND g.escalation_flag IS NOT DISTINCT FROM e.escalation_flag
