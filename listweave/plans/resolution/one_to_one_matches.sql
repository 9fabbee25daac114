-- Going through all pairs in order, keeping the lists of the ids accepted so far.
WITH RECURSIVE ordered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY type ORDER BY measures, uk_id, ofac_id) AS turn
    FROM scored_pairs
), walk AS (
    SELECT type, turn, true AS accepted, [uk_id] AS uk_ids, [ofac_id] AS ofac_ids
    FROM ordered WHERE turn = 1
    UNION ALL
    SELECT p.type, p.turn,
           NOT (list_contains(w.uk_ids, p.uk_id) OR list_contains(w.ofac_ids, p.ofac_id))
               AS is_free,
           if(is_free, w.uk_ids || [p.uk_id], w.uk_ids),
           if(is_free, w.ofac_ids || [p.ofac_id], w.ofac_ids)
    FROM walk w JOIN ordered p ON p.type = w.type AND p.turn = w.turn + 1
)
SELECT type, ofac_id, uk_id, measures[1] AS name_distance
FROM ordered JOIN walk USING (type, turn) WHERE accepted
