-- Requests and hits per UTC hour.
WITH screened AS (
    SELECT *, epoch_us(received_at) - epoch_us(requested_at) > 3600000000 AS late
    FROM cleaned_requests
    LEFT JOIN (SELECT request_id, min(name_distance) AS closest FROM screening_hits GROUP BY ALL)
        USING (request_id)
)
SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start,
       count(*) FILTER (NOT late) AS on_time_count, count(*) FILTER (late) AS late_count,
       count(closest) FILTER (NOT late) AS hit_count,
       count(*) FILTER (NOT late AND closest = 0) AS exact_hit_count
FROM screened GROUP BY ALL
