-- Each pair of ids with the ranking measures of its best candidate; lower is better.
SELECT 'Entity' AS type, uk_id, ofac_id, min([
    name_distance, address_country_distance, address_value_distance, address_postal_code_distance
]) AS measures
FROM entity_scores GROUP BY ALL
UNION ALL
SELECT 'Individual', uk_id, ofac_id, min([
    name_distance, dob_distance, -place_of_birth_overlap, -nationality_overlap,
    (uk_min_dob - DATE '1970-01-01')::INT
])
FROM individual_scores GROUP BY ALL
