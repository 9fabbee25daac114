-- Pairs of person offers with linked names.
WITH offers AS (
    SELECT DISTINCT list_name, id, spelling, lower(trim(place_of_birth, ' ')) AS place,
           lower(trim(entry, ' ')) AS country
    FROM usable_records, unnest(names) spellings(spelling),
         unnest(if(len(nationality) > 0, nationality, [NULL])) entries(entry)
    WHERE type = 'Individual'
)
SELECT u.id AS uk_id, o.id AS ofac_id, uk_name, ofac_name,
       u.place AS uk_place_of_birth, o.place AS ofac_place_of_birth,
       u.country AS uk_nationality, o.country AS ofac_nationality
FROM name_links
JOIN offers u ON u.list_name = 'uk' AND u.spelling = uk_name
JOIN offers o ON o.list_name = 'ofac' AND o.spelling = ofac_name
WHERE type = 'Individual'
