-- Both jobs on the lists without the ids that copy a lower one.
WITH remaining AS (
    SELECT * FROM list_rows
    ANTI JOIN (SELECT * FROM source_duplicates WHERE id <> keep_id) USING (list_name, type, id)
)
SELECT *, count(*) OVER (PARTITION BY type, uk_id) AS uk_match_count
FROM (WITH list_rows AS (SELECT * FROM remaining) SELECT * FROM {best_matches given list_rows})
