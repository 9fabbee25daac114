-- The lines that have a value of each JSON type at each path.
WITH RECURSIVE nodes AS (
    SELECT line_id, list_name, NULL::VARCHAR AS path, doc AS node
    FROM checked_lines WHERE json_type(doc) = 'OBJECT'
    UNION ALL
    SELECT line_id, list_name,
           if(json_type(node) = 'ARRAY', nodes.path || '[]', concat_ws('.', nodes.path, child.key)),
           child.value
    FROM nodes, json_each(node) child
    WHERE json_type(node) IN ('ARRAY', 'OBJECT')
)
SELECT list_name, path, CASE json_type(node)
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'DOUBLE' THEN 'decimal'
           WHEN 'BIGINT' THEN 'integer'
           WHEN 'UBIGINT' THEN 'integer'
           ELSE lower(json_type(node)) END AS json_type,
       count(DISTINCT line_id) AS line_count
FROM nodes WHERE path IS NOT NULL AND json_type(node) <> 'NULL'
GROUP BY ALL
