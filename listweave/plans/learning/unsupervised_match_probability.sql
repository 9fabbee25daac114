-- Twenty iterations of expectation-maximisation over all pairs; g is a pair's posterior.
WITH RECURSIVE shared AS MATERIALIZED (
    SELECT DISTINCT u.id AS uk_id, o.id AS ofac_id, attribute
    FROM attribute_values u JOIN attribute_values o USING (type, attribute, value)
    WHERE type = 'Individual' AND u.list_name = 'uk' AND o.list_name = 'ofac'
), pairs AS MATERIALIZED (
    SELECT uk_id, ofac_id, [coalesce(holds, false)::INT FOR holds IN [
        bool_or(name_distance = 0),
        bool_or(b.min_dob <= b.max_dob AND a.min_dob <= b.max_dob AND b.min_dob <= a.max_dob),
        bool_or(attribute = 'place'),
        bool_or(attribute = 'number')
    ]] AS x
    FROM name_pairs LEFT JOIN shared USING (uk_id, ofac_id)
    LEFT JOIN uk_dob_ranges a ON a.id = uk_id
    LEFT JOIN ofac_dob_ranges b ON b.id = ofac_id
    WHERE type = 'Individual' GROUP BY uk_id, ofac_id
), fitted AS (
    SELECT 0 AS iteration, uk_id, ofac_id, x, 1 / (1 + pow(9, 4 - 2 * list_sum(x))) AS g FROM pairs
    UNION ALL
    SELECT iteration + 1, uk_id, ofac_id, x, 1 / (1 + (1 - p) / p * list_product([
        if(x[i] = 1, (others[i] + 0.5) / (all_others + 1), 1 - (others[i] + 0.5) / (all_others + 1))
        / if(x[i] = 1, (hits[i] + 0.5) / (all_hits + 1), 1 - (hits[i] + 0.5) / (all_hits + 1))
        FOR i IN range(1, 5)
    ]))
    FROM (
        SELECT *, avg(g) OVER () AS p, sum(g) OVER () AS all_hits, sum(1 - g) OVER () AS all_others,
               [sum(g * x[1]) OVER (), sum(g * x[2]) OVER (),
                sum(g * x[3]) OVER (), sum(g * x[4]) OVER ()] AS hits,
               [sum((1 - g) * x[1]) OVER (), sum((1 - g) * x[2]) OVER (),
                sum((1 - g) * x[3]) OVER (), sum((1 - g) * x[4]) OVER ()] AS others
        FROM fitted WHERE iteration < 20
    )
)
SELECT uk_id, ofac_id, g AS match_probability FROM fitted WHERE iteration = 20
