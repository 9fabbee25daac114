-- A fresh run of both jobs on the changed lists.
WITH list_rows AS (SELECT * FROM apply_list_changes)
SELECT * FROM {best_matches given list_rows}
