-- Values a dashboard user can filter on.
SELECT DISTINCT 'product' AS domain, product AS value FROM clean_complaints WHERE product IS NOT NULL
UNION ALL SELECT DISTINCT 'channel', complaint_channel FROM clean_complaints WHERE complaint_channel IS NOT NULL
UNION ALL SELECT DISTINCT 'segment', customer_segment FROM clean_complaints WHERE customer_segment IS NOT NULL
UNION ALL SELECT 'first_day', strftime(min(complaint_date), '%Y-%m-%d') FROM clean_complaints HAVING count(complaint_date) > 0
UNION ALL SELECT 'last_day', strftime(max(complaint_date), '%Y-%m-%d') FROM clean_complaints HAVING count(complaint_date) > 0
UNION ALL SELECT 'severity', unnest(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW'])
