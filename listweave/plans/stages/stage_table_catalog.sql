-- The number of rows of every stage.
SELECT 'uk_list' AS table_name, count(*) AS row_count FROM uk_list
UNION ALL SELECT 'ofac_list', count(*) FROM ofac_list
UNION ALL SELECT 'uk_entity', count(*) FROM uk_list WHERE type = 'Entity'
UNION ALL SELECT 'ofac_entity', count(*) FROM ofac_list WHERE type = 'Entity'
UNION ALL SELECT 'uk_individual', count(*) FROM uk_list WHERE type = 'Individual'
UNION ALL SELECT 'ofac_individual', count(*) FROM ofac_list WHERE type = 'Individual'
UNION ALL SELECT 'explode_entities', count(*) FROM explode_entities
UNION ALL SELECT 'explode_individuals', count(*) FROM explode_individuals
UNION ALL SELECT 'uk_dob_ranges', count(*) FROM uk_dob_ranges
UNION ALL SELECT 'ofac_dob_ranges', count(*) FROM ofac_dob_ranges
UNION ALL SELECT 'entity_scores', count(*) FROM entity_scores
UNION ALL SELECT 'individual_candidates', count(*) FROM individual_candidates
UNION ALL SELECT 'entity_match_job', count(*) FROM entity_match_job
UNION ALL SELECT 'individual_match_job', count(*) FROM individual_match_job
