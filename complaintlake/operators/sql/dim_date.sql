-- One row per day with a complaint.
SELECT strftime(d, '%Y-%m-%d') AS date_key, d AS full_date, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(isodow(d) AS INTEGER) AS day_of_week, dayname(d) AS day_name,
       CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM (SELECT DISTINCT CAST(complaint_date AS DATE) AS d FROM clean_complaints) days
