-- The exact numbers of distinct names that the sketches estimate.
SELECT type, count(DISTINCT name) FILTER (list_name = 'uk') AS uk_names,
       count(DISTINCT name) FILTER (list_name = 'ofac') AS ofac_names,
       count(DISTINCT name) AS all_names, uk_names + ofac_names - all_names AS shared_names
FROM record_names GROUP BY type
