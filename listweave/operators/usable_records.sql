-- The organisations and people with a usable id, and each record's cleaned names.
SELECT *, list_distinct([
    lower(trim(text, ' ')) FOR text IN [name] || [entry.value FOR entry IN coalesce(aliases, [])]
]) AS names
FROM list_rows
WHERE type IN ('Entity', 'Individual') AND id IS NOT NULL
