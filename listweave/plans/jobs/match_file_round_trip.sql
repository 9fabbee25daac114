-- Writing a match file and reading it back changes nothing.
SELECT * FROM entity_scores
