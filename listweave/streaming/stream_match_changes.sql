-- Both jobs with each OFAC change standing as a record under its change id.
WITH arrivals AS (
    SELECT * FROM change_rows
    WHERE list_name = 'ofac' AND change_kind <> 'remove' AND type IN ('Entity', 'Individual')
), compared AS (
    SELECT * FROM list_rows WHERE list_name = 'uk'
    UNION ALL BY NAME SELECT * REPLACE (change_id AS id) FROM arrivals
), found AS (
    WITH list_rows AS (SELECT * FROM compared) SELECT * FROM {best_matches given list_rows}
)
SELECT a.change_id, a.id AS ofac_id, a.type, f.uk_id, f.name_distance
FROM arrivals a LEFT JOIN found f ON f.ofac_id = a.change_id
