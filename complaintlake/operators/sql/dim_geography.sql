-- Distinct regions numbered by first appearance in (customer, date, id) order.
WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY customer_id, complaint_date, complaint_id) AS seq FROM clean_complaints
), members AS (
    SELECT geography, min(seq) AS first_seq FROM ordered GROUP BY geography
)
SELECT CAST(row_number() OVER (ORDER BY first_seq) AS INTEGER) AS geography_id, geography AS region_name
FROM members
