-- Untouched records, and the record of each id's last change unless that removes it.
SELECT DISTINCT list_name, id, NULL::BIGINT AS change_id, * EXCLUDE (list_name, written_id, id)
FROM list_rows ANTI JOIN change_rows USING (list_name, id)
WHERE id IS NOT NULL
UNION ALL BY NAME
SELECT * EXCLUDE (change_kind, published_at, received_at)
FROM change_rows
QUALIFY change_kind <> 'remove' AND row_number() OVER (
    PARTITION BY list_name, id ORDER BY published_at DESC, change_id DESC) = 1
