-- Distinct product hierarchy members numbered by first appearance in (customer, date, id) order.
WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY customer_id, complaint_date, complaint_id) AS seq FROM clean_complaints
), members AS (
    SELECT product, sub_product, issue, sub_issue, min(seq) AS first_seq FROM ordered
    GROUP BY product, sub_product, issue, sub_issue
)
SELECT CAST(row_number() OVER (ORDER BY first_seq) AS INTEGER) AS product_id, product AS product_name,
       sub_product AS sub_product_name, issue AS issue_category, sub_issue
FROM members
