WITH headers AS (
    SELECT file_id, file_name,
           [if(name LIKE '"%"', name[2:-2], name)
            FOR name IN string_split(if(line[1] = chr(65279), line[2:], line), ',')] AS names
    FROM $file_lines
    WHERE feed = 'sensor' AND line_no = 1
), checked AS (
    SELECT file_id, file_name,
           [name FOR name IN ['aqi', 'pm25', 'sensor_location', 'created_at']
            IF NOT list_contains(names, name)] AS missing_required,
           [name FOR name IN ['aqi_category', 'temperature', 'humidity', 'wind_speed']
            IF NOT list_contains(names, name)] AS missing_optional
    FROM headers
)
SELECT file_id, file_name, len(missing_required) = 0 AS accepted, missing_required, missing_optional
FROM checked
