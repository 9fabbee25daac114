-- The places and countries that both ids of a match have.
WITH places AS (
    SELECT list_name, id, list(value) AS items
    FROM attribute_values WHERE type = 'Individual' AND attribute = 'place' GROUP BY ALL
), countries AS (
    SELECT list_name, id, list(DISTINCT country_code) AS items
    FROM nationality_codes WHERE country_code IS NOT NULL GROUP BY ALL
)
SELECT ofac_id, uk_id,
       if(up.id IS NULL OR op.id IS NULL, -1, len(list_intersect(up.items, op.items)))::INT
           AS shared_places,
       if(uc.id IS NULL OR oc.id IS NULL, -1, len(list_intersect(uc.items, oc.items)))::INT
           AS shared_countries
FROM individual_match_job
LEFT JOIN places up ON up.list_name = 'uk' AND up.id = uk_id
LEFT JOIN places op ON op.list_name = 'ofac' AND op.id = ofac_id
LEFT JOIN countries uc ON uc.list_name = 'uk' AND uc.id = uk_id
LEFT JOIN countries oc ON oc.list_name = 'ofac' AND oc.id = ofac_id
