-- Every value of either id of a match, and the lists that have it.
WITH fields AS (
    SELECT list_name, type, id, unnest(map_entries(MAP {
        'name': names,
        'address': [entry.value FOR entry IN addresses],
        'country': [entry.country FOR entry IN addresses],
        'postal_code': [entry.postal_code FOR entry IN addresses],
        'id_number': [entry.value FOR entry IN id_numbers],
        'nationality': nationality,
        'date_of_birth': reported_dates_of_birth,
        'place_of_birth': [place_of_birth],
        'position': [r.position]
    })) AS field
    FROM usable_records r
), known AS (
    SELECT DISTINCT list_name, type, id, field.key AS field_name,
           lower(trim(text, ' ')) AS field_value
    FROM fields, unnest(field.value) texts(text)
    WHERE field_value <> ''
), ends AS (
    SELECT *, unnest(['uk', 'ofac']) AS list_name, unnest([uk_id, ofac_id]) AS id FROM best_matches
)
SELECT type, ofac_id, uk_id, name_distance, field_name, field_value,
       if(count(*) = 2, 'both', min(list_name)) AS found_in
FROM ends JOIN known USING (list_name, type, id)
GROUP BY type, ofac_id, uk_id, name_distance, field_name, field_value
