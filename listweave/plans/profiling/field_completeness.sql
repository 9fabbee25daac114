-- Each field as a list of its texts, classed as null, blank or filled.
WITH fields AS (
    SELECT list_name, type, unnest(map_entries(MAP {
        'name': if(name IS NULL, NULL, [name]),
        'aliases': [entry.value FOR entry IN aliases],
        'addresses': [entry.value FOR entry IN addresses],
        'id_numbers': [entry.value FOR entry IN id_numbers],
        'nationality': nationality,
        'place_of_birth': if(place_of_birth IS NULL, NULL, [place_of_birth]),
        'position': if(r.position IS NULL, NULL, [r.position]),
        'reported_dates_of_birth': reported_dates_of_birth
    })) AS field
    FROM list_rows r WHERE type IN ('Entity', 'Individual')
), counted AS (
    SELECT *, len([text FOR text IN field.value IF trim(text, ' ,') <> '']) AS informative
    FROM fields
)
SELECT list_name, type, field.key AS field_name,
       count(*) FILTER (informative IS NULL) AS null_count,
       count(*) FILTER (informative = 0) AS blank_count,
       count(*) FILTER (informative > 0) AS filled_count
FROM counted GROUP BY ALL
