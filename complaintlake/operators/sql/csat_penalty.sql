-- Mean satisfaction without and with escalation, and the drop.
SELECT avg(CASE WHEN escalation_flag = 0 THEN satisfaction_score END) AS avg_csat_not_escalated,
       avg(CASE WHEN escalation_flag = 1 THEN satisfaction_score END) AS avg_csat_escalated,
       avg(CASE WHEN escalation_flag = 0 THEN satisfaction_score END)
         - avg(CASE WHEN escalation_flag = 1 THEN satisfaction_score END) AS csat_drop
FROM clean_complaints
