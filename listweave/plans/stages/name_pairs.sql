-- Linked names with all the ids that bear them.
SELECT l.type, u.id AS uk_id, o.id AS ofac_id, uk_name, ofac_name, name_distance
FROM name_links l
JOIN record_names u ON u.list_name = 'uk' AND u.type = l.type AND u.name = uk_name
JOIN record_names o ON o.list_name = 'ofac' AND o.type = l.type AND o.name = ofac_name
