-- Each worded birth date from the padded start of its first piece to the end of its last one read.
WITH reported AS (
    SELECT id, lower(trim(unnest(reported_dates_of_birth), ' ')) AS dob
    FROM usable_records WHERE list_name = 'ofac' AND type = 'Individual'
), pieces AS (
    SELECT DISTINCT dob, place,
           string_split(if(contains(dob, ' to '), dob, replace(dob, 'circa ', '')), ' to ')[place]
               AS piece
    FROM reported, range(1, 3) places(place)
), readings AS (
    SELECT dob, place, unnest([
        {'fineness': 3, 'length': INTERVAL 1 DAY, 'margin': to_days(days_around_day),
         'start': try_strptime(regexp_extract(piece, '^\d\d [a-z]{3} \d{4}$'), '%d %b %Y')},
        {'fineness': 2, 'length': INTERVAL 1 MONTH, 'margin': to_months(months_around_month),
         'start': try_strptime(regexp_extract(piece, '^[a-z]{3} \d{4}$'), '%b %Y')},
        {'fineness': 1, 'length': INTERVAL 1 YEAR, 'margin': to_months(months_around_year),
         'start': try_strptime(regexp_extract(piece, '\d{4}$'), '%Y')}
    ], recursive := true), starts_with(dob, 'circa')::INT AS padded
    FROM pieces CROSS JOIN match_rules
), bounds AS (
    SELECT dob, place, (start - margin * padded)::DATE AS first_day,
           ((start + length - INTERVAL 1 DAY) + margin * padded)::DATE AS last_day
    FROM readings WHERE year(start) > 0
    QUALIFY fineness = max(fineness) OVER (PARTITION BY dob, place)
)
SELECT r.id, r.dob, starts_with(r.dob, 'circa') AS circa, opening.first_day AS min_dob,
       coalesce(closing.last_day, opening.last_day) AS max_dob
FROM reported r
LEFT JOIN bounds opening ON opening.dob = r.dob AND opening.place = 1
LEFT JOIN bounds closing ON closing.dob = r.dob AND closing.place = 2
