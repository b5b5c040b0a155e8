-- Median score per status over current complaints, before filling.
SELECT resolution_status, median(satisfaction_score) AS median_score,
       count(satisfaction_score) AS scored_rows, count(*) - count(satisfaction_score) AS missing_rows
FROM current_complaints WHERE resolution_status IS NOT NULL GROUP BY resolution_status
