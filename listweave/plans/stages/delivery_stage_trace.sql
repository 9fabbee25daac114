-- The rows of each id in every stage of both jobs, on the accepted records of the delivery.
WITH list_rows AS (SELECT * FROM ingest_list_files WHERE list_name IN ('uk', 'ofac'))
SELECT * FROM {stage_rows_per_id given list_rows}
