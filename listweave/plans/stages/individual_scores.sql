-- Person candidates with each pair of birth ranges that passes the birth test.
WITH cut AS (
    SELECT *, [
        [trim(piece, ' ') FOR piece IN string_split(text, ',')]
        FOR text IN [uk_place_of_birth, ofac_place_of_birth, uk_nationality, ofac_nationality]
    ] AS pieces
    FROM individual_candidates
)
SELECT uk_id, ofac_id, uk_name, ofac_name, u.dob AS uk_dob, o.dob AS ofac_dob,
       cut.* EXCLUDE (uk_id, ofac_id, uk_name, ofac_name, pieces),
       edit_distance(uk_name, ofac_name) AS name_distance,
       abs(u.min_dob - o.min_dob)::INT AS dob_distance,
       if(pieces[1] IS NULL OR pieces[2] IS NULL, -1,
          len(list_intersect(pieces[1], pieces[2])))::INT AS place_of_birth_overlap,
       if(pieces[3] IS NULL OR pieces[4] IS NULL, -1,
          len(list_intersect(pieces[3], pieces[4])))::INT AS nationality_overlap,
       u.min_dob AS uk_min_dob, o.min_dob AS ofac_min_dob
FROM cut
JOIN birth_ranges u ON u.list_name = 'uk' AND u.id = uk_id
JOIN birth_ranges o ON o.list_name = 'ofac' AND o.id = ofac_id
CROSS JOIN match_rules
WHERE list_bool_or([bound BETWEEN o.min_dob AND o.max_dob FOR bound IN [u.min_dob, u.max_dob]])
   OR full_overlap AND o.min_dob <= o.max_dob AND o.min_dob BETWEEN u.min_dob AND u.max_dob
