WITH lines AS (
    SELECT file_id, site, line_no, string_split(line, ';') AS cells
    FROM $file_lines
    WHERE feed = 'station'
), titles AS (
    SELECT file_id, cells AS header, generate_subscripts(cells, 1) AS place, unnest(cells) AS name
    FROM lines
    WHERE line_no = 3
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_id, name ORDER BY place) - 1 AS earlier
    FROM titles
), picked AS (
    SELECT file_id, line_no, site, if(earlier = 0, name, name || '.' || earlier) AS title,
           cells[list_position(header, 'Data/Hora')] AS time_text, cells[place] AS text,
           CASE WHEN header[place + 1] ILIKE '%status%' THEN nullif(cells[place + 1], '') END AS status
    FROM lines JOIN numbered USING (file_id)
    WHERE line_no > 3
)
SELECT file_id, line_no, title, site, try_cast(time_text AS TIMESTAMP) AS measured_at, status,
       CASE WHEN coalesce(status, '') NOT IN ('InVld', 'Inv', 'INVÁLIDO')
                 AND regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(text AS DOUBLE))
            THEN try_cast(text AS DOUBLE) END AS value
FROM picked
WHERE title <> 'Data/Hora' AND title NOT ILIKE '%status%'
  AND regexp_full_match(time_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
  AND time_text >= '0001' AND measured_at IS NOT NULL
