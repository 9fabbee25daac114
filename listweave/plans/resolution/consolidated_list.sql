-- The records of each party, pooled under its UK id if it has one.
WITH pooled AS (
    SELECT r.type, if(m.uk_id IS NULL, list_name, 'uk') AS lead_list, coalesce(m.uk_id, id) lead_id,
           list(if(list_name = 'ofac', id, NULL)) AS ofac_ids, [
               flatten(list(names)),
               flatten(list([entry.country FOR entry IN addresses])),
               flatten(list([entry.value FOR entry IN id_numbers])),
               flatten(list(reported_dates_of_birth))
           ] AS written
    FROM usable_records r
    LEFT JOIN best_matches m ON r.list_name = 'ofac' AND m.type = r.type AND m.ofac_id = r.id
    GROUP BY ALL
), tidied AS (
    SELECT *, [
        list_sort(list_distinct([nullif(lower(trim(text, ' ')), '') FOR text IN texts]))
        FOR texts IN written
    ] AS known
    FROM pooled
)
SELECT type, lead_list, lead_id, list_sort(list_distinct(ofac_ids)) AS ofac_ids, known[1] AS names,
       known[2] AS countries, known[3] AS id_numbers, known[4] AS dates_of_birth
FROM tidied
