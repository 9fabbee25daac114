-- UK ids that are the best match of several OFAC ids.
SELECT type, uk_id, count(*) AS dup_count, list(ofac_id ORDER BY ofac_id) AS dup_ids
FROM best_matches GROUP BY type, uk_id HAVING dup_count > 1
