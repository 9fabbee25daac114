-- The latest decided review of each pair.
SELECT uk_id, ofac_id, arg_max(confirmed, (reviewed_at, review_id)) AS verdict,
       min(reviewed_at) AS first_decided_at
FROM (
    SELECT * REPLACE (try_cast(regexp_extract(uk_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS uk_id)
    FROM match_reviews
)
WHERE uk_id IS NOT NULL AND confirmed IS NOT NULL
GROUP BY ALL
