-- Ids whose names are similar with their words sorted.
WITH forms AS (
    SELECT list_name, type, id,
           array_to_string(list_sort(regexp_extract_all(name, '[\p{L}\p{Nd}]+')), ' ') AS name
    FROM record_names
), reordered AS (
    WITH record_names AS (SELECT * FROM forms WHERE name <> '')
    SELECT type, uk_id, ofac_id, min(name_distance) AS sorted_distance
    FROM {name_pairs given record_names} GROUP BY ALL
)
SELECT *, NOT EXISTS (
    SELECT 1 FROM name_pairs p WHERE p.type = r.type AND p.uk_id = r.uk_id AND p.ofac_id = r.ofac_id
) AS is_new
FROM reordered r
