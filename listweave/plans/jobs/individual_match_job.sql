-- Each OFAC person's best candidate; ties go to the lowest UK id, then the lowest texts.
SELECT DISTINCT ON (ofac_id) * EXCLUDE (uk_min_dob, ofac_min_dob), 1 AS rank
FROM individual_scores
ORDER BY COLUMNS('_distance$'), COLUMNS('_overlap$') DESC, uk_min_dob, uk_id,
         COLUMNS('^(uk|ofac)_(name|dob|place|nationality)') NULLS FIRST
