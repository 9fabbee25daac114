-- The best hit of each request in each list.
SELECT request_id, list_name, arg_min(id, (name_distance, id)) AS id,
       min(name_distance) AS name_distance, count(DISTINCT id) AS hit_count
FROM screening_hits GROUP BY request_id, list_name
