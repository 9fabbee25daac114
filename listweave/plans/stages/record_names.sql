-- The distinct names of each party.
SELECT list_name, type, id, spelling AS name,
       bool_or(spelling IS NOT DISTINCT FROM lower(trim(r.name, ' '))) AS is_primary
FROM usable_records r, unnest(names) AS spellings(spelling)
GROUP BY list_name, type, id, spelling
