-- How many rows each party has in each stage of its job.
WITH exploded AS (
    SELECT list_name, 'Entity' AS type, id FROM explode_entities
    UNION ALL SELECT list_name, 'Individual', id FROM explode_individuals
), dated AS (
    SELECT 'uk' AS list_name, 'Individual' AS type, id FROM uk_dob_ranges
    UNION ALL SELECT 'ofac', 'Individual', id FROM ofac_dob_ranges
), paired AS (
    SELECT 'Entity' AS type, uk_id AS uk, ofac_id AS ofac FROM entity_scores
    UNION ALL SELECT 'Individual', uk_id, ofac_id FROM individual_candidates
), matched AS (
    SELECT type, uk_id AS uk, ofac_id AS ofac FROM best_matches
)
SELECT list_name, type, id, record_rows, coalesce(e, 0) AS exploded_rows,
       coalesce(d, 0) AS dob_rows, coalesce(c, 0) AS candidate_rows, coalesce(m, 0) AS match_rows
FROM (SELECT list_name, type, id, count(*) AS record_rows FROM usable_records GROUP BY ALL)
NATURAL LEFT JOIN (SELECT *, count(*) AS e FROM exploded GROUP BY ALL)
NATURAL LEFT JOIN (SELECT *, count(*) AS d FROM dated GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT *, count(*) AS c FROM paired UNPIVOT (id FOR list_name IN (uk, ofac)) GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT *, count(*) AS m FROM matched UNPIVOT (id FOR list_name IN (uk, ofac)) GROUP BY ALL
)
