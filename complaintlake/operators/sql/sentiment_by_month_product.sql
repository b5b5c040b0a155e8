-- Monthly sentiment mix per product.
WITH j AS (
    SELECT strftime(c.complaint_date, '%Y-%m') AS year_month, c.product, s.sentiment_score, s.sentiment_label
    FROM clean_complaints c JOIN complaint_sentiment s ON c.complaint_id = s.complaint_id
), g AS (
    SELECT year_month, product, count(*) AS complaints, avg(sentiment_score) AS a,
           avg(CASE WHEN sentiment_label = 'NEGATIVE' THEN 1.0 ELSE 0.0 END) * 100 AS n
    FROM j GROUP BY year_month, product
)
SELECT year_month, product, complaints, sign(a) * floor(abs(a) * 10000.0 + 0.5 + 1e-9) / 10000.0 AS avg_sentiment_score,
       sign(n) * floor(abs(n) * 100.0 + 0.5 + 1e-9) / 100.0 AS negative_pct
FROM g
