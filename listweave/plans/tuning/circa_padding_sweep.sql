-- The individual job under three paddings.
WITH unpadded AS (
    SELECT * REPLACE (0 AS days_around_day, 0 AS months_around_month, 0 AS months_around_year)
    FROM match_rules
), widened AS (SELECT * REPLACE (12 AS months_around_year) FROM match_rules)
SELECT padding, ofac_id, uk_id, name_distance, dob_distance FROM (
    SELECT 'standard' AS padding, * FROM individual_match_job
    UNION ALL (
        WITH match_rules AS (SELECT * FROM unpadded)
        SELECT 'none', * FROM {individual_match_job given match_rules, name_links}
    ) UNION ALL (
        WITH match_rules AS (SELECT * FROM widened)
        SELECT 'wide', * FROM {individual_match_job given match_rules, name_links}
    )
)
