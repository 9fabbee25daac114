-- Standard addresses with several organisations of one list.
SELECT value AS address, count(*) FILTER (list_name = 'uk') AS uk_id_count,
       count(*) FILTER (list_name = 'ofac') AS ofac_id_count
FROM attribute_values WHERE type = 'Entity' AND attribute = 'address'
GROUP BY value HAVING uk_id_count > 1 OR ofac_id_count > 1
