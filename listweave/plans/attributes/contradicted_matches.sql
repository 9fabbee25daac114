-- Matches whose ids both have some attribute, and have no value of any in common.
SELECT m.*, list_sort(list(DISTINCT u.attribute)) AS conflicts
FROM best_matches m
JOIN attribute_values u ON u.list_name = 'uk' AND u.type = m.type AND u.id = m.uk_id
JOIN attribute_values o ON o.list_name = 'ofac' AND o.type = m.type AND o.id = m.ofac_id
WHERE u.attribute = o.attribute AND u.attribute IN ('address', 'number', 'place')
GROUP BY ALL
HAVING NOT bool_or(u.value = o.value)
