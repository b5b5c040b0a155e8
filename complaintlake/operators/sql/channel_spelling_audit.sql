-- Raw channel spellings, their cleaned value and counts.
WITH s AS (
    SELECT complaint_channel AS raw_channel,
           regexp_replace(complaint_channel, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS st
    FROM current_complaints
), c AS (
    SELECT raw_channel,
           CASE WHEN st IS NULL THEN NULL ELSE list_aggregate(list_transform(range(1, length(st) + 1),
               lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substring(st, i - 1, 1), '\p{L}')
                         THEN upper(substring(st, i, 1)) ELSE lower(substring(st, i, 1)) END), 'string_agg', '') END AS cleaned_channel
    FROM s
)
SELECT raw_channel, cleaned_channel, count(*) AS complaints,
       coalesce(cleaned_channel IN ('Mobile App', 'Web Portal', 'Phone / Contact Center', 'Branch', 'Written / Mail'), false) AS is_known
FROM c GROUP BY 1, 2
