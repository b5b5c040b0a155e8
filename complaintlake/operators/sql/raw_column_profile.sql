-- Per column of the feed as delivered: rows, nulls, blanks, distinct values and text length range.
WITH l AS (
    SELECT 0 AS pos, 'complaint_id' AS column_name, CAST(complaint_id AS VARCHAR) AS v, true AS is_text FROM complaint_feed
    UNION ALL SELECT 1 AS pos, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS v, true AS is_text FROM complaint_feed
    UNION ALL SELECT 2 AS pos, 'complaint_date' AS column_name, CAST(complaint_date AS VARCHAR) AS v, true AS is_text FROM complaint_feed
    UNION ALL SELECT 3 AS pos, 'product' AS column_name, CAST(product AS VARCHAR) AS v, true AS is_text FROM complaint_feed
    UNION ALL SELECT 4 AS pos, 'sub_product' AS column_name, CAST(sub_product AS VARCHAR) AS v, true AS is_text FROM complaint_feed
    UNION ALL SELECT 5 AS pos, 'issue' AS column_name, CAST(issue AS VARCHAR) AS v, true AS is_text FROM complaint_feed
    UNION ALL SELECT 6 AS pos, 'sub_issue' AS column_name, CAST(sub_issue AS VARCHAR) AS v, true AS is_text FROM complaint_feed
    UNION ALL SELECT 7 AS pos, 'complaint_channel' AS column_name, CAST(complaint_channel AS VARCHAR) AS v, true AS is_text FROM complaint_feed
    UNION ALL SELECT 8 AS pos, 'customer_age' AS column_name, CAST(customer_age AS VARCHAR) AS v, false AS is_text FROM complaint_feed
    UNION ALL SELECT 9 AS pos, 'customer_segment' AS column_name, CAST(customer_segment AS VARCHAR) AS v, true AS is_text FROM complaint_feed
    UNION ALL SELECT 10 AS pos, 'geography' AS column_name, CAST(geography AS VARCHAR) AS v, true AS is_text FROM complaint_feed
    UNION ALL SELECT 11 AS pos, 'account_tenure_months' AS column_name, CAST(account_tenure_months AS VARCHAR) AS v, false AS is_text FROM complaint_feed
    UNION ALL SELECT 12 AS pos, 'transaction_frequency' AS column_name, CAST(transaction_frequency AS VARCHAR) AS v, false AS is_text FROM complaint_feed
    UNION ALL SELECT 13 AS pos, 'monthly_spend' AS column_name, CAST(monthly_spend AS VARCHAR) AS v, false AS is_text FROM complaint_feed
    UNION ALL SELECT 14 AS pos, 'complaint_text' AS column_name, CAST(complaint_text AS VARCHAR) AS v, true AS is_text FROM complaint_feed
    UNION ALL SELECT 15 AS pos, 'response_date' AS column_name, CAST(response_date AS VARCHAR) AS v, true AS is_text FROM complaint_feed
    UNION ALL SELECT 16 AS pos, 'resolution_date' AS column_name, CAST(resolution_date AS VARCHAR) AS v, true AS is_text FROM complaint_feed
    UNION ALL SELECT 17 AS pos, 'resolution_status' AS column_name, CAST(resolution_status AS VARCHAR) AS v, true AS is_text FROM complaint_feed
    UNION ALL SELECT 18 AS pos, 'resolution_type' AS column_name, CAST(resolution_type AS VARCHAR) AS v, true AS is_text FROM complaint_feed
    UNION ALL SELECT 19 AS pos, 'escalation_flag' AS column_name, CAST(escalation_flag AS VARCHAR) AS v, false AS is_text FROM complaint_feed
    UNION ALL SELECT 20 AS pos, 'satisfaction_score' AS column_name, CAST(satisfaction_score AS VARCHAR) AS v, false AS is_text FROM complaint_feed
    UNION ALL SELECT 21 AS pos, 'agent_team' AS column_name, CAST(agent_team AS VARCHAR) AS v, true AS is_text FROM complaint_feed
    UNION ALL SELECT 22 AS pos, 'received_at' AS column_name, CAST(received_at AS VARCHAR) AS v, false AS is_text FROM complaint_feed
    UNION ALL SELECT 23 AS pos, 'batch_id' AS column_name, CAST(batch_id AS VARCHAR) AS v, false AS is_text FROM complaint_feed
)
SELECT column_name, count(*) AS rows, count(*) - count(v) AS nulls,
       count(*) FILTER (WHERE is_text AND v IS NOT NULL AND regexp_full_match(v, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) AS blanks,
       count(DISTINCT v) AS distinct_values,
       CAST(min(CASE WHEN is_text THEN length(v) END) AS INTEGER) AS min_length,
       CAST(max(CASE WHEN is_text THEN length(v) END) AS INTEGER) AS max_length
FROM l GROUP BY column_name
