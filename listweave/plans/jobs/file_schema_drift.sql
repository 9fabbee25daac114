-- The declared places of each line, and the keys and values at them that depart from the schema.
WITH RECURSIVE shape AS (
    SELECT parent, unnest(keys) AS key, kind FROM (VALUES
        ('', ['id', 'type', 'name', 'place_of_birth', 'position'], 'VARCHAR'),
        ('', ['aliases', 'addresses', 'id_numbers'], 'ARRAY'),
        ('', ['nationality', 'reported_dates_of_birth'], 'ARRAY'),
        ('aliases', [NULL], 'OBJECT'), ('aliases[]', ['type', 'value'], 'VARCHAR'),
        ('addresses', [NULL], 'OBJECT'),
        ('addresses[]', ['country', 'postal_code', 'value'], 'VARCHAR'),
        ('id_numbers', [NULL], 'OBJECT'), ('id_numbers[]', ['comment', 'value'], 'VARCHAR'),
        ('nationality', [NULL], 'VARCHAR'), ('reported_dates_of_birth', [NULL], 'VARCHAR')
    ) places(parent, keys, kind)
), used AS (
    SELECT line_id, list_name, file_name, doc FROM checked_lines WHERE json_type(doc) = 'OBJECT'
), nodes AS (
    SELECT line_id, list_name, file_name, '' AS path, doc AS node, NULL::VARCHAR AS finding
    FROM used
    UNION ALL
    SELECT line_id, list_name, file_name,
           if(c.key IS NULL, c.parent || '[]', concat_ws('.', nullif(c.parent, ''), c.key)),
           c.value, CASE
               WHEN kind IS NULL THEN 'unknown'
               WHEN replace(json_type(c.value), 'UBIGINT', 'BIGINT')
                   NOT IN ('NULL', if(c.key = 'id' AND list_name <> 'uk', 'BIGINT', kind))
               THEN 'wrong_type' END
    FROM (
        SELECT line_id, list_name, file_name, nodes.path AS parent,
               if(json_type(node) = 'OBJECT', child.key, NULL) AS key,
               if(regexp_full_match(child.value, '-?[0-9]+'), '0'::JSON, child.value) AS value
        FROM nodes, json_each(node) child
        WHERE finding IS NULL AND json_type(node) IN ('ARRAY', 'OBJECT')
    ) c LEFT JOIN shape s ON s.parent = c.parent AND s.key IS NOT DISTINCT FROM c.key
), findings AS (
    SELECT line_id, list_name, file_name, path, finding FROM nodes WHERE finding IS NOT NULL
    UNION
    SELECT line_id, list_name, file_name, concat_ws('.', nullif(path, ''), key), 'missing'
    FROM nodes JOIN shape ON parent = path
    WHERE finding IS NULL AND json_type(node) = 'OBJECT' AND NOT list_contains(json_keys(node), key)
)
SELECT list_name, file_name, path, finding, count(*) AS line_count, min(line_id) AS first_line_id,
       count(*) / any_value(size) AS line_share
FROM findings
JOIN (SELECT list_name, file_name, count(*) AS size FROM used GROUP BY ALL)
    USING (list_name, file_name)
GROUP BY list_name, file_name, path, finding
