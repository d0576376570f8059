WITH split AS (
    SELECT file_id, line_no, site,
           [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(
                if(line_no = 1 AND line[1] = chr(65279), line[2:], line) || ',',
                '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM $file_lines
    WHERE line <> '' AND file_id IN (SELECT file_id FROM $sensor_file_column_check WHERE accepted)
), picked AS (
    SELECT line.file_id, line.line_no, line.site,
           [line.fields[list_position(header.fields, name)]
            FOR name IN ['created_at', 'sensor_location', 'aqi', 'pm25', 'aqi_category',
                         'temperature', 'humidity', 'wind_speed']] AS texts
    FROM split AS line JOIN split AS header USING (file_id)
    WHERE header.line_no = 1 AND line.line_no > 1
), typed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                      AND isfinite(try_cast(text AS DOUBLE))
                 THEN try_cast(text AS DOUBLE) END FOR text IN texts] AS numbers
    FROM picked
)
SELECT file_id, line_no, site, texts[1] AS created_at, texts[2] AS sensor_location,
       numbers[3] AS aqi, numbers[4] AS pm25, texts[5] AS aqi_category, texts[6] AS temperature,
       texts[7] AS humidity, texts[8] AS wind_speed
FROM typed
