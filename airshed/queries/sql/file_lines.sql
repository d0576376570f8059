-- Every line of every delivered file.
WITH split AS (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS lines FROM landed_files)
SELECT file_id, feed, site, file_name, generate_subscripts(lines, 1)::INT AS line_no,
       unnest(lines) AS line
FROM split
