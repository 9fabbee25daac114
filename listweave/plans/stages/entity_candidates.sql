-- The organisation candidates without their distances.
SELECT DISTINCT COLUMNS('^(uk|ofac)_') FROM entity_scores
