-- Each hitting request with the same requester's respellings in the next ten minutes.
WITH screened AS (
    SELECT *, request_id IN (SELECT request_id FROM screening_hits) AS hits FROM cleaned_requests
)
SELECT a.request_id AS first_request_id, b.request_id AS retry_request_id, a.requester_id,
       edit_distance(a.name, b.name) AS edit_count, b.hits AS retry_hits
FROM screened a JOIN screened b ON b.requester_id = a.requester_id
 AND epoch_us(b.requested_at) - epoch_us(a.requested_at) BETWEEN 1 AND 600000000
WHERE a.hits AND b.name <> '' AND edit_count IN (1, 2)
