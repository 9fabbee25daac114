-- Each nationality spelling of each person, with its code if the lookup has it.
SELECT list_name, id, value AS spelling, country_code
FROM attribute_values LEFT JOIN country_names ON country_names.spelling = value
WHERE type = 'Individual' AND attribute = 'nationality'
