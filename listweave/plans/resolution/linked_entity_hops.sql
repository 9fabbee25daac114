-- A breadth-first search from the matched OFAC organisations.
WITH RECURSIVE held AS MATERIALIZED (
    SELECT id, attribute, value FROM attribute_values
    WHERE list_name = 'ofac' AND type = 'Entity' AND attribute IN ('address', 'number')
), found (ofac_id, hops, origin_id) USING KEY (ofac_id) AS (
    SELECT ofac_id, 0, ofac_id FROM entity_match_job
    UNION ALL
    SELECT b.id, min(f.hops) + 1, min(f.origin_id)
    FROM found f JOIN held a ON a.id = f.ofac_id JOIN held b USING (attribute, value)
    WHERE b.id NOT IN (SELECT ofac_id FROM recurring.found)
    GROUP BY b.id
)
SELECT * FROM found
