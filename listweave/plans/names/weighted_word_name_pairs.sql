-- The cosine of the word weights of all organisation names that share a word.
WITH entities AS (SELECT DISTINCT list_name, name FROM record_names WHERE type = 'Entity'),
uses AS (
    SELECT DISTINCT name, unnest(regexp_extract_all(name, '[\p{L}\p{Nd}]+')) AS word FROM entities
),
weighted AS (
    SELECT *, ln(1 + (SELECT count(DISTINCT name) FROM entities) / count(*) OVER same) ^ 2 AS mass
    FROM uses WINDOW same AS (PARTITION BY word)
), terms AS (
    SELECT *, sum(mass) OVER (PARTITION BY list_name, name) AS total
    FROM weighted JOIN entities USING (name)
)
SELECT u.name AS uk_name, o.name AS ofac_name,
       least(sum(u.mass) / sqrt(max(u.total) * max(o.total)), 1) AS similarity
FROM terms u JOIN terms o ON u.list_name = 'uk' AND o.list_name = 'ofac' AND o.word = u.word
GROUP BY ALL HAVING similarity >= 0.8
