-- Each request with every usable record that it hits, once per similar name.
WITH listed AS (SELECT unnest(names) AS listed_name, * FROM usable_records),
asked AS (
    SELECT DISTINCT name, length(name) + unnest(range(-2, 3)) AS size
    FROM cleaned_requests WHERE name <> ''
), near AS (
    SELECT a.name, l.listed_name, edit_distance(a.name, l.listed_name) AS name_distance
    FROM asked a JOIN (SELECT DISTINCT listed_name FROM listed) l ON length(l.listed_name) = a.size
    WHERE name_distance <= 2
)
SELECT q.request_id, q.requester_id, q.requested_at, near.name_distance, r.*
FROM cleaned_requests q
JOIN near ON near.name = q.name
JOIN listed r ON r.listed_name = near.listed_name AND r.type = coalesce(q.type, r.type)
WHERE CASE r.type
    WHEN 'Entity' THEN coalesce(len(r.addresses), 0) = 0 OR EXISTS (
        SELECT 1 FROM (SELECT lower(trim(unnest(r.addresses).country, ' ')) AS listed_country)
        WHERE coalesce(edit_distance(q.country, listed_country), 1) <= 2)
    ELSE q.min_dob IS NULL OR EXISTS (
        SELECT 1 FROM birth_ranges b
        WHERE b.list_name = r.list_name AND b.id = r.id
          AND list_contains([lower(trim(text, ' ')) FOR text IN r.reported_dates_of_birth], b.dob)
          AND b.min_dob <= b.max_dob AND b.min_dob <= q.max_dob AND q.min_dob <= b.max_dob)
    END
