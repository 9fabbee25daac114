-- Every UK name compared with every OFAC name of its type and about its length.
WITH spelled AS (SELECT DISTINCT list_name, type, name FROM record_names),
reach AS (
    SELECT type, name, length(name) + unnest(range(-max_name_edits, max_name_edits + 1)) AS size
    FROM spelled CROSS JOIN match_rules WHERE list_name = 'uk'
)
SELECT u.type, u.name AS uk_name, o.name AS ofac_name,
       edit_distance(u.name, o.name) AS name_distance
FROM reach u JOIN spelled o ON o.list_name = 'ofac' AND o.type = u.type AND length(o.name) = u.size
WHERE name_distance <= (SELECT max_name_edits FROM match_rules)
