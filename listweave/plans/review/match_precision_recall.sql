-- Matches against verdicts, for pairs whose ids both have a record of the type.
WITH parties AS (SELECT DISTINCT list_name, type, id FROM usable_records),
judged AS (
    SELECT u.type, verdict, m.uk_id IS NOT NULL AS predicted
    FROM verdicts v
    JOIN parties u ON u.list_name = 'uk' AND u.id = v.uk_id
    JOIN parties o ON o.list_name = 'ofac' AND o.id = v.ofac_id AND o.type = u.type
    LEFT JOIN best_matches m ON m.type = u.type AND m.uk_id = v.uk_id AND m.ofac_id = v.ofac_id
)
SELECT type, count(*) FILTER (predicted AND verdict) AS true_positives,
       count(*) FILTER (predicted AND NOT verdict) AS false_positives,
       count(*) FILTER (NOT predicted AND verdict) AS false_negatives,
       count(*) FILTER (NOT predicted AND NOT verdict) AS true_negatives,
       true_positives / nullif(count(*) FILTER (predicted), 0) AS match_precision,
       true_positives / nullif(count(*) FILTER (verdict), 0) AS match_recall
FROM (VALUES ('Entity'), ('Individual')) t(type) LEFT JOIN judged USING (type)
GROUP BY type
