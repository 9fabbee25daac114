-- The default parameters of matching, as one row.
SELECT 2 AS max_name_edits, false AS full_overlap,
       15 AS days_around_day, 2 AS months_around_month, 6 AS months_around_year
