-- The raw OFAC rows behind each duplicate.
SELECT m.uk_id, m.ofac_id, m.name_distance, r.* EXCLUDE (id)
FROM best_matches m
JOIN duplicate_ids d ON d.type = m.type AND d.uk_id = m.uk_id
JOIN ofac_list r ON r.type = m.type AND r.id = m.ofac_id
