-- How many matches have each value of each score.
WITH scores AS (
    SELECT 'Entity' AS type, measure, score
    FROM entity_match_job UNPIVOT (score FOR measure IN (COLUMNS('_distance$')))
    UNION ALL
    SELECT 'Individual', measure, score
    FROM individual_match_job UNPIVOT (score FOR measure IN (COLUMNS('_(distance|overlap)$')))
)
SELECT type, measure, score, count(*) AS match_count,
       count(*) / sum(count(*)) OVER (PARTITION BY type, measure) AS share
FROM scores GROUP BY type, measure, score
