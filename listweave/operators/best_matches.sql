-- The best UK id of each OFAC id, for both record types.
SELECT type, ofac_id, uk_id, measures[1] AS name_distance
FROM scored_pairs
QUALIFY row_number() OVER (PARTITION BY type, ofac_id ORDER BY measures, uk_id) = 1
