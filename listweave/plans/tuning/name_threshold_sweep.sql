-- Both jobs ranked afresh under each name limit from 0 to 3.
WITH widened AS (SELECT * REPLACE (3 AS max_name_edits) FROM match_rules),
pairs AS (
    WITH match_rules AS (SELECT * FROM widened) SELECT * FROM {scored_pairs given match_rules}
),
ranked AS (
    SELECT t.type, max_distance::INT AS max_distance, uk_id, row_number() OVER (
        PARTITION BY t.type, max_distance, ofac_id ORDER BY measures, uk_id) AS place
    FROM (VALUES ('Entity'), ('Individual')) t(type) CROSS JOIN range(4) limits(max_distance)
    LEFT JOIN pairs p ON p.type = t.type AND p.measures[1] <= max_distance
)
SELECT type, max_distance, sum(partners)::BIGINT AS id_pairs, sum(wins)::BIGINT AS match_count,
       count(*) FILTER (wins > 1) AS duplicate_uk_ids
FROM (
    SELECT type, max_distance, uk_id, count(uk_id) AS partners,
           count(uk_id) FILTER (place = 1) AS wins
    FROM ranked GROUP BY ALL
)
GROUP BY ALL
