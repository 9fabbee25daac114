-- The first cause that explains each duplicate.
WITH partners AS (
    SELECT d.type, d.uk_id, dup_count, p.ofac_id,
           bool_and(name_distance > 0 AND length(uk_name) <= 7 AND length(ofac_name) <= 7) AS short
    FROM duplicate_ids d
    JOIN name_pairs p ON p.type = d.type AND p.uk_id = d.uk_id AND list_contains(dup_ids, p.ofac_id)
    GROUP BY ALL
)
SELECT p.type, uk_id, dup_count, CASE
    WHEN count(keep_id) = dup_count AND count(DISTINCT keep_id) = 1 THEN 'source_duplicates'
    WHEN bool_or(short) THEN 'short_name'
    ELSE 'possible_false_positive' END AS cause
FROM partners p
LEFT JOIN source_duplicates s ON s.list_name = 'ofac' AND s.type = p.type AND s.id = p.ofac_id
GROUP BY p.type, uk_id, dup_count
