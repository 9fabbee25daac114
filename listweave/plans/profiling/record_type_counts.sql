-- The rows of each type in each list.
SELECT type, count(*) FILTER (list_name = 'uk') AS uk_records,
       count(*) FILTER (list_name = 'ofac') AS ofac_records,
       count(DISTINCT list_name) = 2 AS in_both
FROM list_rows GROUP BY type
