-- Spellings missing from the lookup, each compared with every known one.
WITH uses AS (
    SELECT list_name, type, id, value AS spelling
    FROM attribute_values WHERE attribute = 'nationality'
    UNION
    SELECT list_name, type, id, lower(trim(unnest(addresses).country, ' ')) FROM usable_records
), missing AS (
    SELECT spelling, count(*) AS party_count
    FROM uses ANTI JOIN country_names USING (spelling)
    WHERE spelling <> '' GROUP BY spelling
)
SELECT DISTINCT ON (m.spelling) m.*, k.spelling AS closest_spelling, k.country_code,
       edit_distance(m.spelling, k.spelling) AS edit_count
FROM missing m LEFT JOIN country_names k ON edit_distance(m.spelling, k.spelling) <= 2
ORDER BY edit_count, closest_spelling
