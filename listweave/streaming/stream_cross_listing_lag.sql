-- Additions to both lists with a name in common, at most 336 hours apart.
WITH list_rows AS (SELECT * FROM change_rows WHERE change_kind = 'add'),
added AS (SELECT *, unnest(names) AS spelling FROM {usable_records given list_rows})
SELECT DISTINCT u.change_id AS uk_change_id, o.change_id AS ofac_change_id, u.type, u.id AS uk_id,
       o.id AS ofac_id, (epoch_us(u.published_at) - epoch_us(o.published_at)) // 1000000 lag_seconds
FROM added u JOIN added o ON o.type = u.type AND o.spelling = u.spelling
WHERE u.list_name = 'uk' AND o.list_name = 'ofac' AND u.spelling <> ''
  AND abs(epoch_us(u.published_at) - epoch_us(o.published_at)) <= 336 * 3600000000
