-- Each party's distinct id numbers, street addresses, birth places and nationality spellings.
WITH numbers AS (
    SELECT list_name, type, id,
           lower(regexp_replace(unnest(id_numbers).value, '[^A-Za-z0-9]', '', 'g')) AS value
    FROM usable_records
), streets AS (
    SELECT list_name, type, id, [
        trim(piece, ' ') FOR piece IN string_split(lower(address.value), ',')
        IF trim(piece, ' ') <> ''
    ] AS pieces
    FROM usable_records, unnest(addresses) AS entries(address)
), texts AS (
    SELECT list_name, type, id, 'place' AS attribute, place_of_birth AS text FROM usable_records
    UNION ALL
    SELECT list_name, type, id, 'nationality', unnest(nationality) FROM usable_records
)
SELECT list_name, type, id, 'number' AS attribute, value
FROM numbers WHERE length(value) >= 6 AND regexp_matches(value, '[1-9]')
UNION
SELECT list_name, type, id, 'address', array_to_string(pieces, ', ')
FROM streets WHERE len(pieces) >= 2
UNION
SELECT list_name, type, id, attribute, trim(piece, ' ')
FROM texts, unnest(regexp_split_to_array(lower(text), ',|\([0-9]+\)')) AS pieces(piece)
WHERE trim(piece, ' ') <> ''
