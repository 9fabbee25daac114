-- Every request screened against both editions of the lists, keeping the hits of only one.
WITH earlier AS (
    SELECT request_id, requester_id, list_name, id, min(name_distance) AS name_distance
    FROM screening_hits GROUP BY ALL
), later AS (
    WITH list_rows AS (SELECT * FROM apply_list_changes)
    SELECT request_id, requester_id, list_name, id, min(name_distance) AS name_distance
    FROM {screening_hits given list_rows} GROUP BY ALL
)
SELECT request_id, requester_id, list_name, id,
       if(earlier.name_distance IS NULL, 'new', 'cleared') AS difference,
       coalesce(earlier.name_distance, later.name_distance) AS name_distance
FROM earlier FULL JOIN later USING (request_id, requester_id, list_name, id)
WHERE earlier.name_distance IS NULL OR later.name_distance IS NULL
