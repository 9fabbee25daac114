-- The characters at the first difference of reviewed name pairs that are one edit apart.
WITH edits AS (
    SELECT *, length(uk_name) - length(ofac_name) AS surplus,
           [i FOR i IN range(1, length(uk_name) + 2) IF uk_name[i] <> ofac_name[i]][1] AS spot
    FROM name_pairs JOIN verdicts USING (uk_id, ofac_id) WHERE name_distance = 1
)
SELECT if(surplus < 0, '', uk_name[spot]) AS uk_char,
       if(surplus > 0, '', ofac_name[spot]) AS ofac_char,
       count(*) FILTER (verdict) AS confirmed_count,
       count(*) FILTER (NOT verdict) AS rejected_count,
       confirmed_count / count(*) AS confirmed_share
FROM edits GROUP BY uk_char, ofac_char
