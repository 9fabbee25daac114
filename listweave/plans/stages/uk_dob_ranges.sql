-- Each numeric birth date as a first day and a span of one day, month or year.
WITH reported AS (
    SELECT id, lower(trim(unnest(reported_dates_of_birth), ' ')) AS dob
    FROM usable_records WHERE list_name = 'uk' AND type = 'Individual'
), cut AS (
    SELECT *, regexp_extract(dob, '([0-9]+)/([0-9]+)/([0-9]+)', ['d', 'm', 'y']) AS n FROM reported
), starts AS (
    SELECT *, try_cast(concat_ws('-', n.y, n.m, n.d) AS DATE) AS that_day,
           try_cast(concat_ws('-', n.y, n.m, '01') AS DATE) AS that_month,
           try_cast(n.y || '-01-01' AS DATE) AS that_year
    FROM cut
), spans AS (
    SELECT id, dob, CASE
        WHEN length(n.y) <> 4 OR n.y = '0000' THEN NULL
        WHEN strftime(that_day, '%d/%m/%Y') = dob THEN {'start': that_day, 'length': INTERVAL 1 DAY}
        WHEN strftime(that_month, '%m') = n.m THEN {'start': that_month, 'length': INTERVAL 1 MONTH}
        ELSE {'start': that_year, 'length': INTERVAL 1 YEAR} END AS span
    FROM starts
)
SELECT id, dob, span.start AS min_dob, (span.start + span.length)::DATE - 1 AS max_dob FROM spans
