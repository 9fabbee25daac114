-- Each node with the lowest UK id that it can reach.
WITH RECURSIVE edges AS MATERIALIZED (SELECT type, uk_id, ofac_id FROM scored_pairs),
reach AS (
    SELECT type, uk_id, uk_id AS source FROM edges
    UNION
    SELECT r.type, b.uk_id, r.source
    FROM reach r
    JOIN edges a ON a.type = r.type AND a.uk_id = r.uk_id
    JOIN edges b ON b.type = a.type AND b.ofac_id = a.ofac_id
), nodes AS (
    SELECT DISTINCT type, unnest(['uk', 'ofac']) AS list_name, unnest([uk_id, ofac_id]) AS id,
           cluster_id
    FROM edges
    JOIN (SELECT type, uk_id, min(source) AS cluster_id FROM reach GROUP BY ALL) USING (type, uk_id)
)
SELECT *, count(*) FILTER (list_name = 'uk') OVER same AS uk_count,
       count(*) FILTER (list_name = 'ofac') OVER same AS ofac_count
FROM nodes WINDOW same AS (PARTITION BY type, cluster_id)
