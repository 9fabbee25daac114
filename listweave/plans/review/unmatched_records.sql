-- Parties without a match, with the first stage that lacks them.
WITH reached AS (
    SELECT stage, type, unnest(['uk', 'ofac']) AS list_name, unnest([uk_id, ofac_id]) AS id FROM (
        SELECT 'paired' AS stage, type, uk_id, ofac_id FROM name_pairs
        UNION ALL SELECT 'scored', type, uk_id, ofac_id FROM scored_pairs
        UNION ALL SELECT 'matched', type, uk_id, ofac_id FROM best_matches
    )
    UNION SELECT 'listed', type, list_name, id FROM usable_records
    UNION SELECT 'named', type, list_name, id FROM record_names
    UNION SELECT 'dated', 'Individual', list_name, id FROM birth_ranges
          WHERE min_dob IS NOT NULL AND max_dob IS NOT NULL
)
SELECT list_name, type, id, CASE
    WHEN NOT bool_or(stage = 'named') THEN 'no_name'
    WHEN NOT bool_or(stage = 'paired') THEN 'no_similar_name'
    WHEN type = 'Entity' AND NOT bool_or(stage = 'scored') THEN 'country_differs'
    WHEN type = 'Individual' AND NOT bool_or(stage = 'dated') THEN 'no_birth_date'
    WHEN NOT bool_or(stage = 'scored') THEN 'birth_date_differs'
    ELSE 'outranked' END AS reason
FROM reached GROUP BY list_name, type, id HAVING NOT bool_or(stage = 'matched')
