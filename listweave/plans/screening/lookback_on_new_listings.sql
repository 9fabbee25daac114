-- Hits on added records by requests from the 720 hours before the addition.
WITH list_rows AS (SELECT * FROM change_rows WHERE change_kind = 'add')
SELECT list_name, change_id, requester_id, id, count(DISTINCT request_id) AS request_count,
       max(requested_at) AS last_requested_at, min(name_distance) AS name_distance
FROM {screening_hits given list_rows}
WHERE epoch_us(published_at) - epoch_us(requested_at) BETWEEN 1 AND 720 * 3600000000
GROUP BY ALL
