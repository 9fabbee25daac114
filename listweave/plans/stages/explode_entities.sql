-- Organisations, one row per id number, alias and distinct address.
SELECT r.* EXCLUDE (type, addresses, place_of_birth, nationality),
       lower(trim(address.country, ' ')) AS address_country,
       lower(trim(address.value, ' ')) AS address_value,
       lower(trim(address.postal_code, ' ')) AS address_postal_code
FROM alias_rows r, unnest(if(
    len(addresses) > 0,
    list_filter(addresses, lambda entry, place: list_position(addresses, entry) = place),
    [NULL]
)) entries(address)
WHERE type = 'Entity'
