-- Escalation rate with its Wald interval, in percent.
WITH p AS (SELECT count(*) AS n, avg(escalation_flag) AS p FROM clean_complaints)
SELECT n, sign(p * 100) * floor(abs(p * 100) * 100.0 + 0.5 + 1e-9) / 100.0 AS rate_pct,
       sign((p - 1.96 * sqrt(p * (1 - p) / n)) * 100) * floor(abs((p - 1.96 * sqrt(p * (1 - p) / n)) * 100) * 100.0 + 0.5 + 1e-9) / 100.0 AS ci_low_pct,
       sign((p + 1.96 * sqrt(p * (1 - p) / n)) * 100) * floor(abs((p + 1.96 * sqrt(p * (1 - p) / n)) * 100) * 100.0 + 0.5 + 1e-9) / 100.0 AS ci_high_pct
FROM p
