-- Latest valid delivery per complaint; timestamps parsed from 'yyyy-MM-dd HH:mm:ss' text.
SELECT complaint_id, customer_id, complaint_ts AS complaint_date, product, sub_product, issue, sub_issue,
       complaint_channel, customer_age, customer_segment, geography, account_tenure_months,
       transaction_frequency, monthly_spend, complaint_text,
       CASE WHEN regexp_full_match(response_date, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_strptime(response_date, '%Y-%m-%d %H:%M:%S') END AS response_date,
       CASE WHEN regexp_full_match(resolution_date, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_strptime(resolution_date, '%Y-%m-%d %H:%M:%S') END AS resolution_date,
       resolution_status, resolution_type, escalation_flag, satisfaction_score, agent_team
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(complaint_date, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN try_strptime(complaint_date, '%Y-%m-%d %H:%M:%S') END AS complaint_ts
    FROM complaint_feed
) parsed
WHERE complaint_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY received_at DESC) = 1
