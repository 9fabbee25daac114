-- Matches of which exactly one id is missing from the changed lists, with that id's last change,
-- unless that is an OFAC id whose party has another one left.
SELECT * FROM (
    SELECT m.type, uk_id, ofac_id, any_value(c.list_name) AS removed_from,
           arg_max(c.change_id, (published_at, c.change_id)) AS change_id,
           max(published_at) AS removed_at
    FROM best_matches m
    JOIN change_rows c ON c.id = if(c.list_name = 'uk', uk_id, ofac_id)
    ANTI JOIN apply_list_changes still ON still.list_name = c.list_name AND still.id = c.id
    GROUP BY m.type, uk_id, ofac_id
    HAVING count(DISTINCT c.list_name) = 1
) gone
WHERE removed_from = 'uk' OR NOT EXISTS (
    SELECT 1 FROM best_matches m
    JOIN apply_list_changes still ON still.list_name = 'ofac' AND still.id = m.ofac_id
    WHERE m.type = gone.type AND m.uk_id = gone.uk_id
)
