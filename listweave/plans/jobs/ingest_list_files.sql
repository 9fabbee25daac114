-- The accepted lines as typed records.
SELECT line_id, list_name, id, unnest(from_json(doc, '{
    "type": "VARCHAR",
    "name": "VARCHAR",
    "aliases": [{"type": "VARCHAR", "value": "VARCHAR"}],
    "addresses": [{"country": "VARCHAR", "postal_code": "VARCHAR", "value": "VARCHAR"}],
    "id_numbers": [{"comment": "VARCHAR", "value": "VARCHAR"}],
    "nationality": ["VARCHAR"],
    "place_of_birth": "VARCHAR",
    "position": "VARCHAR",
    "reported_dates_of_birth": ["VARCHAR"]
}'))
FROM checked_lines WHERE outcome = 'accepted'
