-- Each match beside the match when records with a null alias list have no name.
WITH nameless AS (SELECT * REPLACE (if(aliases IS NULL, NULL, name) AS name) FROM list_rows),
narrowed AS (
    WITH list_rows AS (SELECT * FROM nameless) SELECT * FROM {best_matches given list_rows}
)
SELECT m.*, s.uk_id AS strict_uk_id, s.name_distance AS strict_name_distance
FROM best_matches m LEFT JOIN narrowed s ON s.type = m.type AND s.ofac_id = m.ofac_id
