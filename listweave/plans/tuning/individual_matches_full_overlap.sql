-- The individual job with the two-sided birth test.
WITH two_sided AS (SELECT * REPLACE (true AS full_overlap) FROM match_rules),
overlapping AS (
    WITH match_rules AS (SELECT * FROM two_sided)
    SELECT * FROM {individual_match_job given match_rules, name_links}
)
SELECT f.ofac_id, f.uk_id, f.name_distance, f.dob_distance, f.place_of_birth_overlap,
       f.nationality_overlap, s.uk_id AS standard_uk_id
FROM overlapping f LEFT JOIN individual_match_job s ON s.ofac_id = f.ofac_id
