-- The birth date ranges of both lists.
SELECT 'uk' AS list_name, id, dob, min_dob, max_dob FROM uk_dob_ranges
UNION
SELECT 'ofac', id, dob, min_dob, max_dob FROM ofac_dob_ranges
