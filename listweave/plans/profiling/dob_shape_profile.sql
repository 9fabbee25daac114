-- Reported birth dates by their length.
SELECT list_name, length(dob)::INT AS dob_length, count(*) AS value_count,
       min(dob) AS min_value, max(dob) AS max_value
FROM (
    SELECT list_name, lower(trim(
        unnest(if(len(reported_dates_of_birth) > 0, reported_dates_of_birth, [NULL])), ' '
    )) AS dob
    FROM list_rows WHERE type = 'Individual'
)
GROUP BY ALL
