-- Hits per requester, listing and UTC day.
SELECT requester_id, list_name, id, make_timestamp(epoch_us(requested_at))::DATE AS alert_day,
       count(DISTINCT request_id) AS request_count,
       arg_min(request_id, (requested_at, request_id)) AS first_request_id,
       min(name_distance) AS name_distance
FROM screening_hits GROUP BY ALL
