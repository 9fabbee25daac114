-- OFAC ids whose match differs between the two editions.
SELECT type, ofac_id, earlier.uk_id AS old_uk_id, later.uk_id AS new_uk_id,
       if(old_uk_id IS NULL, 'new', if(new_uk_id IS NULL, 'lost', 'moved')) AS difference
FROM best_matches earlier FULL JOIN incremental_rematch later USING (type, ofac_id)
WHERE old_uk_id IS DISTINCT FROM new_uk_id
