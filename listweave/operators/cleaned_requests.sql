-- Each screening request once, with cleaned text and its date of birth as a range.
WITH once AS (SELECT DISTINCT * FROM screening_requests),
born AS (
    WITH usable_records AS (
        SELECT 'uk' AS list_name, 'Individual' AS type, request_id AS id,
               [date_of_birth] AS reported_dates_of_birth
        FROM once
    )
    SELECT * FROM {uk_dob_ranges given usable_records}
)
SELECT request_id, requester_id, requested_at, received_at, type, lower(trim(name, ' ')) AS name,
       lower(trim(country, ' ')) AS country, min_dob, max_dob
FROM once JOIN born ON born.id = once.request_id
