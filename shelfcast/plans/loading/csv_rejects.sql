-- uses: screened_lines
SELECT line_id, file_name, line_text, outcome AS reason
FROM screened_lines
WHERE outcome NOT IN ('header', 'empty', 'accepted')
