-- The lines that are neither blank nor accepted.
SELECT line_id, list_name, file_name, outcome AS reason, line_text
FROM checked_lines WHERE outcome NOT IN ('blank', 'accepted')
