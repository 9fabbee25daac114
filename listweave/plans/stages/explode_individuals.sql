-- People, one row per id number, alias and nationality.
SELECT r.* EXCLUDE (type, addresses, place_of_birth, nationality),
       lower(trim(place_of_birth, ' ')) AS place_of_birth, lower(trim(entry, ' ')) AS nationality
FROM alias_rows r, unnest(if(len(nationality) > 0, nationality, [NULL])) entries(entry)
WHERE type = 'Individual'
