-- Customer attributes from each customer's earliest complaint.
SELECT customer_id, customer_segment, customer_age, account_tenure_months, transaction_frequency, monthly_spend
FROM clean_complaints
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY complaint_date, complaint_id) = 1
