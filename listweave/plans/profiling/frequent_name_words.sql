-- The words in at least one in 200 of the names of a type.
SELECT type, word, count(*) AS name_count
FROM record_names n, unnest(list_distinct(regexp_extract_all(name, '[\p{L}\p{Nd}]+'))) words(word)
GROUP BY type, word
HAVING 200 * count(*) >= (SELECT count(*) FROM record_names every WHERE every.type = n.type)
