-- Every pair of person names whose trigram sets have a Jaccard similarity of at least 0.7.
WITH trigrams AS (
    SELECT DISTINCT list_name, name, substr(name, unnest(range(1, length(name) - 1)), 3) AS trigram
    FROM record_names WHERE type = 'Individual'
), sized AS (SELECT *, count(*) OVER (PARTITION BY list_name, name) AS size FROM trigrams)
SELECT u.name AS uk_name, o.name AS ofac_name,
       count(*) / (max(u.size) + max(o.size) - count(*)) AS similarity
FROM sized u JOIN sized o ON u.list_name = 'uk' AND o.list_name = 'ofac' AND o.trigram = u.trigram
GROUP BY ALL HAVING similarity >= 0.7
