-- Ids of one list with similar names and a similar country or a shared day of birth.
WITH reach AS (SELECT *, length(name) + unnest(range(-2, 3)) AS size FROM record_names),
alike AS (
    SELECT a.list_name, a.type, a.id AS low_id, b.id AS high_id,
           min(edit_distance(a.name, b.name)) AS name_distance
    FROM reach a JOIN record_names b
      ON b.list_name = a.list_name AND b.type = a.type AND length(b.name) = a.size AND a.id < b.id
    GROUP BY ALL HAVING name_distance <= 2
), countries AS (
    SELECT list_name, id,
           lower(trim(unnest(if(len(addresses) > 0, addresses, [NULL])).country, ' ')) AS country
    FROM usable_records WHERE type = 'Entity'
)
SELECT p.* FROM alike p
JOIN countries a ON a.list_name = p.list_name AND a.id = low_id
JOIN countries b ON b.list_name = p.list_name AND b.id = high_id
WHERE type = 'Entity' AND coalesce(edit_distance(a.country, b.country), 1) <= 2
UNION
SELECT p.* FROM alike p
JOIN birth_ranges a ON a.list_name = p.list_name AND a.id = low_id AND a.min_dob <= a.max_dob
JOIN birth_ranges b ON b.list_name = p.list_name AND b.id = high_id AND b.min_dob <= b.max_dob
WHERE type = 'Individual' AND greatest(a.min_dob, b.min_dob) <= least(a.max_dob, b.max_dob)
