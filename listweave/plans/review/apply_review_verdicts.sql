-- Each OFAC id's last confirmed pair, or else its best candidate that was not rejected.
WITH parties AS (SELECT DISTINCT list_name, type, id FROM usable_records),
approved AS (
    SELECT u.type, v.ofac_id, arg_max(v.uk_id, (reviewed_at, review_id)) AS uk_id
    FROM verdicts v
    JOIN match_reviews r ON r.ofac_id = v.ofac_id AND r.confirmed
        AND try_cast(regexp_extract(r.uk_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) = v.uk_id
    JOIN parties u ON u.list_name = 'uk' AND u.id = v.uk_id
    JOIN parties o ON o.list_name = 'ofac' AND o.id = v.ofac_id AND o.type = u.type
    WHERE verdict GROUP BY ALL
), remaining AS (
    SELECT DISTINCT ON (type, ofac_id) type, ofac_id, uk_id
    FROM scored_pairs ANTI JOIN (SELECT * FROM verdicts WHERE NOT verdict) USING (uk_id, ofac_id)
    ORDER BY measures, uk_id
)
SELECT type, ofac_id, coalesce(a.uk_id, r.uk_id) AS uk_id, m.uk_id AS job_uk_id, CASE
           WHEN a.uk_id IS NOT NULL THEN 'confirmed'
           WHEN r.uk_id IS NULL THEN 'withdrawn'
           WHEN r.uk_id = m.uk_id THEN 'automatic'
           ELSE 'fallback' END AS basis
FROM best_matches m
FULL JOIN approved a USING (type, ofac_id)
LEFT JOIN remaining r USING (type, ofac_id)
