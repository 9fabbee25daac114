-- The number of each fault in each list.
UNPIVOT (
    SELECT l.list_name,
        (SELECT count(*) FROM list_rows r WHERE r.list_name = l.list_name AND id IS NULL)
            AS unusable_id,
        (SELECT count(*) - count(DISTINCT r) FROM list_rows r WHERE r.list_name = l.list_name)
            AS repeated_row,
        (SELECT count(*) FROM (
            SELECT id FROM (SELECT DISTINCT * EXCLUDE (written_id) FROM list_rows) r
            WHERE r.list_name = l.list_name AND id IS NOT NULL GROUP BY id HAVING count(*) > 1
        )) AS conflicting_id,
        (SELECT count(*) FROM usable_records r WHERE r.list_name = l.list_name AND aliases IS NULL)
            AS null_aliases,
        (SELECT count(*) FROM usable_records r WHERE r.list_name = l.list_name
            AND list_has_all([''], names)) AS no_name,
        (SELECT count(*) FROM usable_records r WHERE r.list_name = l.list_name
            AND list_bool_or([contains(text, chr(65533)) FOR text IN names])) AS damaged_name,
        (SELECT count(*) FROM usable_records r WHERE r.list_name = l.list_name AND EXISTS (
            SELECT 1 FROM birth_ranges b, unnest(r.reported_dates_of_birth) dates(text)
            WHERE r.type = 'Individual' AND b.list_name = r.list_name AND b.id = r.id
              AND b.dob IS NOT DISTINCT FROM lower(trim(text, ' '))
              AND coalesce(b.min_dob > b.max_dob, true)
        )) AS bad_birth_date
    FROM (VALUES ('uk'), ('ofac')) l(list_name)
) ON COLUMNS(* EXCLUDE (list_name)) INTO NAME fault VALUE fault_count
