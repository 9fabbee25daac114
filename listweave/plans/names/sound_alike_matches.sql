-- People with equal Soundex codes and agreeing births. Vowels are 0; h and w, 7, separate nothing.
WITH cut AS (
    SELECT *, regexp_extract_all(regexp_replace(name, '[^a-z -]', '', 'g'), '[a-z]+') AS words
    FROM record_names WHERE type = 'Individual'
), numbered AS (
    SELECT *, [{'initial': word[1], 'digits': translate(
        word[1] || regexp_replace(word[2:], '[hw]', '', 'g'),
        'aeiouybfpvcgjkqsxzdtlmnrhw', '00000011112222222233455677'
    )} FOR word IN words] AS coded
    FROM cut WHERE len(words) >= 2
), sounds AS (
    SELECT list_name, id, name, [rpad(concat(c.initial, array_to_string([
        c.digits[i] FOR i IN range(2, length(c.digits) + 1)
        IF c.digits[i] NOT IN ('0', c.digits[i - 1])
    ], '')), 4, '0') FOR c IN coded] AS sound
    FROM numbered
)
SELECT u.id AS uk_id, o.id AS ofac_id, min(edit_distance(u.name, o.name)) AS name_distance
FROM sounds u
JOIN sounds o ON u.list_name = 'uk' AND o.list_name = 'ofac' AND o.sound = u.sound
JOIN uk_dob_ranges a ON a.id = u.id
JOIN ofac_dob_ranges b ON b.id = o.id
WHERE list_bool_or([bound BETWEEN b.min_dob AND b.max_dob FOR bound IN [a.min_dob, a.max_dob]])
GROUP BY ALL
