-- Listed and matched organisations per list and country.
WITH entities AS (SELECT * FROM usable_records WHERE type = 'Entity'),
located AS (
    SELECT DISTINCT list_name, id, country_code
    FROM (SELECT list_name, id, lower(trim(unnest(addresses).country, ' ')) spelling FROM entities)
    JOIN country_names USING (spelling)
), matched_ends AS (
    SELECT 'uk' AS list_name, uk_id AS id, true AS found FROM entity_match_job
    UNION SELECT 'ofac', ofac_id, true FROM entity_match_job
)
SELECT list_name, country_code, count(*) AS listed_ids, count(found) AS matched_ids,
       matched_ids / listed_ids AS matched_share
FROM (SELECT DISTINCT list_name, id FROM entities)
LEFT JOIN located USING (list_name, id)
LEFT JOIN matched_ends USING (list_name, id)
GROUP BY list_name, country_code
