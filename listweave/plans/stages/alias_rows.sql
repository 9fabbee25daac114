-- One row per usable record, id number and distinct alias, the record's own name included.
WITH with_own AS (
    SELECT *, coalesce(aliases, []) || [{'type': 'name', 'value': name}] AS known
    FROM usable_records
)
SELECT list_name, r.type, id, lower(trim(name, ' ')) AS name,
       lower(trim(other.value, ' ')) AS alias_value, lower(trim(other.type, ' ')) AS alias_type,
       lower(trim(paper.value, ' ')) AS id_number_value,
       lower(trim(paper.comment, ' ')) AS id_number_comment,
       lower(trim(r.position, ' ')) AS position, addresses, place_of_birth, nationality
FROM with_own r,
     unnest(list_filter(known, lambda entry, place: list_position(known, entry) = place)) a(other),
     unnest(if(len(id_numbers) > 0, id_numbers, [NULL])) n(paper)
