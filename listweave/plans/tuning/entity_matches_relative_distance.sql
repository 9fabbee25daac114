-- The best of the candidates that have five characters for each edit.
SELECT DISTINCT ON (ofac_id) ofac_id, uk_id, COLUMNS('_distance$')
FROM entity_scores
WHERE 5 * name_distance <= greatest(length(uk_name), length(ofac_name))
ORDER BY COLUMNS('_distance$'), uk_id
