-- Pairs that come first for both of their ids.
SELECT type, ofac_id, uk_id, measures[1] AS name_distance
FROM scored_pairs
QUALIFY row_number() OVER (PARTITION BY type, ofac_id ORDER BY measures, uk_id) = 1
    AND row_number() OVER (PARTITION BY type, uk_id ORDER BY measures, ofac_id) = 1
