-- Pairs of organisation offers with linked names and similar countries.
WITH offers AS (
    SELECT DISTINCT list_name, id, spelling, lower(trim(address.country, ' ')) AS country,
           lower(trim(address.value, ' ')) AS street, lower(trim(address.postal_code, ' ')) AS code
    FROM usable_records, unnest(names) spellings(spelling),
         unnest(if(len(addresses) > 0, addresses, [NULL])) entries(address)
    WHERE type = 'Entity'
)
SELECT u.id AS uk_id, o.id AS ofac_id, uk_name, ofac_name,
       u.country AS uk_address_country, o.country AS ofac_address_country,
       u.street AS uk_address_value, o.street AS ofac_address_value,
       u.code AS uk_address_postal_code, o.code AS ofac_address_postal_code, name_distance,
       coalesce(edit_distance(u.country, o.country), 1) AS address_country_distance,
       coalesce(edit_distance(u.street, o.street), 1) AS address_value_distance,
       coalesce(edit_distance(u.code, o.code), 1) AS address_postal_code_distance
FROM name_links
JOIN offers u ON u.list_name = 'uk' AND u.spelling = uk_name
JOIN offers o ON o.list_name = 'ofac' AND o.spelling = ofac_name
WHERE type = 'Entity' AND address_country_distance <= 2
