-- Per-customer first non-null profile values and complaint behaviour.
SELECT customer_id,
       arg_min(customer_segment, (complaint_date, complaint_id)) FILTER (WHERE customer_segment IS NOT NULL) AS segment,
       arg_min(monthly_spend, (complaint_date, complaint_id)) FILTER (WHERE monthly_spend IS NOT NULL) AS monthly_spend,
       arg_min(account_tenure_months, (complaint_date, complaint_id)) FILTER (WHERE account_tenure_months IS NOT NULL) AS tenure_months,
       arg_min(transaction_frequency, (complaint_date, complaint_id)) FILTER (WHERE transaction_frequency IS NOT NULL) AS transaction_freq,
       count(*) AS complaint_count, avg(resolution_time_days) AS avg_res_time,
       CAST(sum(escalation_flag) AS BIGINT) AS escalation_count, sum(escalation_flag) / count(*) AS escalation_rate,
       avg(satisfaction_score) AS avg_csat
FROM clean_complaints GROUP BY customer_id
