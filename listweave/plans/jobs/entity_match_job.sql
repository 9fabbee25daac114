-- Each OFAC organisation's best candidate; ties go to the lowest UK id, then the lowest texts.
SELECT DISTINCT ON (ofac_id) *, 1 AS rank
FROM entity_scores
ORDER BY COLUMNS('_distance$'), uk_id, COLUMNS('^(uk|ofac)_(name|address)') NULLS FIRST
