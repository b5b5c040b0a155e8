-- Lexicon sentiment score and label per clean complaint.
WITH t AS (SELECT complaint_id, regexp_extract_all(lower(complaint_text), '[\p{L}\p{N}_]+') AS tok FROM clean_complaints),
c AS (
    SELECT complaint_id, len(tok) AS n,
           len(list_filter(tok, lambda x: x IN ('frustrated', 'disappointed', 'severe', 'unauthorized', 'failed', 'crash',
               'crashing', 'crashed', 'terrible', 'delay', 'delayed', 'error', 'unresponsive', 'worst', 'poor',
               'unacceptable', 'dispute', 'disputed', 'stolen', 'locked', 'refund', 'unrecognized', 'chargeback',
               'penalty', 'wrongfully'))) AS neg,
           len(list_filter(tok, lambda x: x IN ('resolved', 'helpful', 'prompt', 'appreciated', 'good', 'satisfied', 'thanks',
               'pleased', 'great', 'excellent', 'fast'))) AS pos
    FROM t
), s AS (SELECT *, CASE WHEN n > 0 THEN (pos - neg) / (n + 1.0) ELSE 0.0 END AS raw FROM c)
SELECT complaint_id, sign(raw) * floor(abs(raw) * 10000.0 + 0.5 + 1e-9) / 10000.0 AS sentiment_score,
       CASE WHEN n = 0 THEN 'NEUTRAL' WHEN neg >= 1 OR raw < -0.05 THEN 'NEGATIVE' WHEN raw > 0.05 THEN 'POSITIVE'
            ELSE 'NEUTRAL' END AS sentiment_label
FROM s
