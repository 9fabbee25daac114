-- Each delivered line with its outcome and, if it is an object, its JSON.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS doc FROM list_lines
), with_id AS (
    SELECT *, try_cast(regexp_extract(doc ->> '$.id', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS id
    FROM parsed
)
SELECT *, CASE
    WHEN regexp_full_match(line_text, '\s*') THEN 'blank'
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
    WHEN NOT list_has_all(['ARRAY', 'NULL'], json_type(doc, [
        '$.aliases', '$.addresses', '$.id_numbers', '$.nationality', '$.reported_dates_of_birth'
    ])) OR NOT list_has_all(['OBJECT', 'NULL'],
        json_type(doc, '$.aliases[*]') || json_type(doc, '$.addresses[*]')
        || json_type(doc, '$.id_numbers[*]')
    ) THEN 'wrong_shape'
    WHEN id IS NULL THEN 'bad_id'
    ELSE 'accepted' END AS outcome
FROM with_id
