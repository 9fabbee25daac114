-- The starting version and each change of an id, in order.
WITH versions AS (
    SELECT list_name, id, change_id, published_at, change_kind IS DISTINCT FROM 'remove' AS listed,
           flatten(list([name] || [entry.value FOR entry IN coalesce(aliases, [])])) AS written
    FROM (SELECT * FROM list_rows WHERE id IS NOT NULL UNION ALL BY NAME SELECT * FROM change_rows)
    GROUP BY ALL
)
SELECT list_name, id, (count(change_id) OVER in_order)::INT AS version_no, change_id,
       published_at AS valid_from, lead(published_at) OVER in_order AS valid_to, listed,
       list_sort(list_distinct([lower(trim(text, ' ')) FOR text IN written IF listed])) AS names
FROM versions
WINDOW in_order AS (PARTITION BY list_name, id ORDER BY published_at NULLS FIRST, change_id)
