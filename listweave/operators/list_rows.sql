-- Every row of both lists, with its id as a number, null where it is unusable.
SELECT 'uk' AS list_name, id AS written_id,
       try_cast(regexp_extract(id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS id, * EXCLUDE (id)
FROM uk_list
UNION ALL
SELECT 'ofac', id::VARCHAR, id, * EXCLUDE (id) FROM ofac_list
