-- Distinct cleaned channels numbered by first appearance in (customer, date, id) order.
WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY customer_id, complaint_date, complaint_id) AS seq FROM clean_complaints
), members AS (
    SELECT complaint_channel, min(seq) AS first_seq FROM ordered GROUP BY complaint_channel
)
SELECT CAST(row_number() OVER (ORDER BY first_seq) AS INTEGER) AS channel_id, complaint_channel AS channel_name
FROM members
