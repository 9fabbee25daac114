-- Ids whose sets of names, addresses and birth dates are all equal.
WITH pooled AS (
    SELECT list_name, type, id, flatten(list(names)) AS names,
           flatten(list(addresses)) AS addresses,
           flatten(list(reported_dates_of_birth)) AS dates
    FROM usable_records GROUP BY ALL
), content AS (
    SELECT list_name, type, id, list_sort(list_distinct(names)) AS names,
           list_sort(list_distinct([lower(trim(text, ' ')) FOR text IN dates])) AS dates,
           list_sort(list_distinct([
               [lower(trim(text, ' ')) FOR text IN [a.country, a.postal_code, a.value]]
               FOR a IN addresses IF coalesce(a.country, a.postal_code, a.value) IS NOT NULL
           ])) AS addresses
    FROM pooled WHERE len(names) > 0
)
SELECT list_name, type, id, min(id) OVER same AS keep_id, count(*) OVER same AS group_size
FROM content
WINDOW same AS (PARTITION BY list_name, type, names, dates, addresses)
QUALIFY group_size > 1
