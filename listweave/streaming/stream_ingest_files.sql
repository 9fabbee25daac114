-- The lines of each file by their outcome.
SELECT list_name, file_name, count(*) AS line_count,
       count(*) FILTER (outcome = 'blank') AS blank_count,
       count(*) FILTER (outcome = 'accepted') AS accepted_count,
       count(*) FILTER (outcome = 'malformed') AS malformed_count,
       count(*) FILTER (outcome = 'wrong_shape') AS wrong_shape_count,
       count(*) FILTER (outcome = 'bad_id') AS bad_id_count
FROM checked_lines GROUP BY ALL
