-- The lowest address distance that each share of the candidates does not exceed.
WITH ranked AS (
    SELECT name_distance, address_value_distance,
           row_number() OVER (PARTITION BY name_distance ORDER BY address_value_distance) AS place,
           count(*) OVER (PARTITION BY name_distance) AS row_count
    FROM entity_scores
    WHERE uk_address_value IS NOT NULL AND ofac_address_value IS NOT NULL
)
SELECT name_distance, pct, address_value_distance, row_count
FROM ranked, unnest([10, 25, 50, 75, 90, 99]) AS shares(pct)
WHERE place = (pct * row_count + 99) // 100
