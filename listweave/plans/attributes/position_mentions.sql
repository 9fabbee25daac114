-- Every person's position searched for the words of every organisation's names.
WITH offices AS (
    SELECT DISTINCT list_name, id, ' ' || array_to_string(
        regexp_extract_all(lower(r.position), '[\p{L}\p{Nd}]+'), ' '
    ) || ' ' AS text
    FROM usable_records r WHERE type = 'Individual' AND r.position IS NOT NULL
), bodies AS MATERIALIZED (
    SELECT list_name, id, name, regexp_extract_all(name, '[\p{L}\p{Nd}]+') AS words,
           ' ' || array_to_string(words, ' ') || ' ' AS phrase
    FROM record_names WHERE type = 'Entity' AND len(words) > 0
)
SELECT DISTINCT ON (p.list_name, p.id, e.list_name, e.id)
       p.list_name AS person_list, p.id AS person_id,
       e.list_name AS entity_list, e.id AS entity_id, name AS entity_name
FROM offices p JOIN bodies e ON contains(text, phrase)
ORDER BY len(words) DESC, name
