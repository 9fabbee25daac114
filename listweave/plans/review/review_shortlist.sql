-- The first three UK ids of each OFAC id.
SELECT type, ofac_id,
       (row_number() OVER (PARTITION BY type, ofac_id ORDER BY measures, uk_id))::INT AS place,
       uk_id, measures[1] AS name_distance,
       count(*) OVER (PARTITION BY type, ofac_id) AS candidate_count,
       count(*) OVER (PARTITION BY type, ofac_id, measures) > 1 AS tied
FROM scored_pairs QUALIFY place <= 3
