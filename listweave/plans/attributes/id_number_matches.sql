-- Ids of one type with a reduced number in common.
SELECT u.type, u.id AS uk_id, o.id AS ofac_id, list(u.value ORDER BY u.value) AS shared_numbers,
       count(m.uk_id) > 0 AS already_matched
FROM attribute_values u
JOIN attribute_values o ON o.type = u.type AND o.attribute = u.attribute AND o.value = u.value
LEFT JOIN best_matches m ON m.type = u.type AND m.uk_id = u.id AND m.ofac_id = o.id
WHERE u.attribute = 'number' AND u.list_name = 'uk' AND o.list_name = 'ofac'
GROUP BY u.type, u.id, o.id
