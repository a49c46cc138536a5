-- uses: screened_lines
SELECT file_name, feed, header_ok,
       count(*) FILTER (outcome = 'accepted') AS n_accepted,
       count(*) FILTER (outcome NOT IN ('header', 'empty', 'accepted')) AS n_rejected,
       count(*) FILTER (outcome = 'empty') AS n_empty
FROM screened_lines
GROUP BY file_name, feed, header_ok
