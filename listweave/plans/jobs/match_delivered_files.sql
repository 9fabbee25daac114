-- Both jobs on the accepted records of the delivery.
WITH list_rows AS (SELECT * FROM ingest_list_files)
SELECT * FROM {best_matches given list_rows}
