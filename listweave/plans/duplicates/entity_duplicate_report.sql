-- Organisation ids with several partners.
SELECT 'uk' AS list_name, uk_id AS id, dup_count, dup_ids FROM duplicate_ids WHERE type = 'Entity'
