-- Largest product share, highest issue escalation rate, highest channel breach rate; ties by name.
WITH p AS (
    SELECT 'product' AS driver, product AS name, count(*) AS k, count(*) * 100.0 / sum(count(*)) OVER () AS value_pct
    FROM clean_complaints WHERE product IS NOT NULL GROUP BY product
), i AS (
    SELECT 'issue' AS driver, issue AS name, avg(escalation_flag) * 100 AS k, avg(escalation_flag) * 100 AS value_pct
    FROM clean_complaints WHERE issue IS NOT NULL GROUP BY issue
), c AS (
    SELECT 'channel' AS driver, complaint_channel AS name, avg(sla_breach_flag) * 100 AS k, avg(sla_breach_flag) * 100 AS value_pct
    FROM clean_complaints WHERE complaint_channel IS NOT NULL GROUP BY complaint_channel
), u AS (SELECT * FROM p UNION ALL SELECT * FROM i UNION ALL SELECT * FROM c)
SELECT driver, name, value_pct FROM u QUALIFY row_number() OVER (PARTITION BY driver ORDER BY k DESC, name) = 1
