-- The distinct changes of both feeds that have a usable id.
SELECT DISTINCT * FROM (
    SELECT 'uk' AS list_name,
           try_cast(regexp_extract(id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS id, * EXCLUDE (id)
    FROM uk_changes
    UNION ALL
    SELECT 'ofac', id, * EXCLUDE (id) FROM ofac_changes
) WHERE id IS NOT NULL
