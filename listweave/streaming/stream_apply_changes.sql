-- The last change of each id.
SELECT list_name, id, change_id, published_at, change_kind <> 'remove' AS listed, type, name,
       count(*) OVER (PARTITION BY list_name, id) AS change_count
FROM change_rows
QUALIFY row_number() OVER (
    PARTITION BY list_name, id ORDER BY published_at DESC, change_id DESC) = 1
