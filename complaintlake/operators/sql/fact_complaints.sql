-- Clean complaints with dimension names replaced by surrogate ids.
SELECT c.complaint_id, c.customer_id, p.product_id, ch.channel_id, g.geography_id, c.complaint_date,
       c.response_date, c.resolution_date, c.resolution_time_days, c.sla_breach_flag, c.resolution_status,
       c.resolution_type, c.escalation_flag, c.repeat_complaint_flag, c.satisfaction_score, c.agent_team,
       c.complaint_text, c.severity_level
FROM clean_complaints c
LEFT JOIN dim_product p ON c.product IS NOT DISTINCT FROM p.product_name
    AND c.sub_product IS NOT DISTINCT FROM p.sub_product_name
    AND c.issue IS NOT DISTINCT FROM p.issue_category AND c.sub_issue IS NOT DISTINCT FROM p.sub_issue
LEFT JOIN dim_channel ch ON c.complaint_channel IS NOT DISTINCT FROM ch.channel_name
LEFT JOIN dim_geography g ON c.geography IS NOT DISTINCT FROM g.region_name
