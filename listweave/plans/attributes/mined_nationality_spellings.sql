-- The OFAC spelling that most matches pair with each UK spelling.
WITH paired AS (
    SELECT ofac_id, u.spelling AS uk_spelling, o.spelling AS ofac_spelling
    FROM individual_match_job
    JOIN nationality_codes u ON u.list_name = 'uk' AND u.id = uk_id
    JOIN nationality_codes o ON o.list_name = 'ofac' AND o.id = ofac_id
)
SELECT DISTINCT ON (uk_spelling) uk_spelling, ofac_spelling, support, match_count
FROM (SELECT uk_spelling, ofac_spelling, count(*) AS support FROM paired GROUP BY ALL)
JOIN (SELECT uk_spelling, count(DISTINCT ofac_id) AS match_count FROM paired GROUP BY ALL)
    USING (uk_spelling)
ORDER BY support DESC, ofac_spelling
