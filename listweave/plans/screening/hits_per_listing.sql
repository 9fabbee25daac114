-- The requests that hit each id.
SELECT list_name, id, count(*) AS request_count, count(DISTINCT requester_id) AS requester_count,
       count(*) FILTER (closest > 0) AS inexact_count,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM (
    SELECT list_name, id, request_id, requester_id, requested_at, min(name_distance) AS closest
    FROM screening_hits GROUP BY ALL
)
GROUP BY ALL
