-- Hits on any version of an OFAC id, kept if that version was in force at the request.
WITH versions AS (
    SELECT * FROM list_rows
    UNION ALL BY NAME
    SELECT * FROM change_rows WHERE change_kind <> 'remove'
), hits AS (
    WITH list_rows AS (SELECT * FROM versions WHERE list_name = 'ofac')
    SELECT * FROM {screening_hits given list_rows}
)
SELECT request_id, id AS ofac_id, change_id, min(name_distance) AS name_distance
FROM hits h
WHERE change_id IS NOT DISTINCT FROM (
    SELECT arg_max(c.change_id, (c.published_at, c.change_id))
    FROM ofac_changes c WHERE c.id = h.id AND c.published_at <= h.requested_at
)
GROUP BY ALL
