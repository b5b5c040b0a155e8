-- Clean complaints: normalised categories, filled narrative and score, resolution time, SLA, repeat and severity.
WITH stripped AS (
    SELECT * REPLACE (
        regexp_replace(complaint_channel, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS complaint_channel,
        regexp_replace(product, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS product,
        regexp_replace(issue, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS issue,
        coalesce(complaint_text, 'No complaint narrative provided.') AS complaint_text)
    FROM current_complaints
), normalised AS (
    SELECT * REPLACE (
        CASE WHEN complaint_channel IS NULL THEN NULL ELSE list_aggregate(list_transform(
            range(1, length(complaint_channel) + 1),
            lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substring(complaint_channel, i - 1, 1), '\p{L}')
                      THEN upper(substring(complaint_channel, i, 1))
                      ELSE lower(substring(complaint_channel, i, 1)) END), 'string_agg', '') END AS complaint_channel)
    FROM stripped
), medians AS (
    SELECT resolution_status AS status, median(satisfaction_score) AS median_score
    FROM normalised WHERE resolution_status IS NOT NULL GROUP BY resolution_status
), filled AS (
    SELECT n.* REPLACE (coalesce(n.satisfaction_score, m.median_score, 3.0) AS satisfaction_score)
    FROM normalised n LEFT JOIN medians m ON n.resolution_status = m.status
), timed AS (
    SELECT *,
           round_even(date_diff('second', complaint_date, resolution_date) / 864.0, 0) / 100.0 AS resolution_time_days,
           date_diff('second', lag(complaint_date) OVER (PARTITION BY customer_id ORDER BY complaint_date, complaint_id),
                     complaint_date) AS gap_seconds
    FROM filled
), flagged AS (
    SELECT *,
           CASE WHEN resolution_time_days > 5.0 THEN 1 ELSE 0 END AS sla_breach_flag,
           CASE WHEN floor(gap_seconds / 86400) <= 90 THEN 1 ELSE 0 END AS repeat_complaint_flag
    FROM timed
)
SELECT complaint_id, customer_id, complaint_date, product, sub_product, issue, sub_issue, complaint_channel,
       customer_age, customer_segment, geography, account_tenure_months, transaction_frequency, monthly_spend,
       complaint_text, response_date, resolution_date, resolution_status, resolution_type, escalation_flag,
       satisfaction_score, agent_team, resolution_time_days, sla_breach_flag, repeat_complaint_flag,
       CASE WHEN escalation_flag = 1 AND sla_breach_flag = 1 THEN 'CRITICAL'
            WHEN escalation_flag = 1 OR repeat_complaint_flag = 1 OR issue = 'Fraud & Unauthorized Transaction' THEN 'HIGH'
            WHEN resolution_time_days > 4.0 THEN 'MEDIUM'
            ELSE 'LOW' END AS severity_level
FROM flagged
