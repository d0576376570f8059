SELECT raw.reading_id, raw.site, raw.sensor_location, raw.created_at,
       CASE WHEN typed.created_at IS NULL THEN 'bad_time'
            WHEN raw.aqi_category = 'não encontrado' THEN 'not_found'
            WHEN raw.sensor_location IS NULL THEN 'no_sensor'
            ELSE 'duplicate' END AS reason,
       CASE WHEN reason = 'duplicate' THEN kept.reading_id END AS kept_reading_id
FROM sensor_readings AS raw
JOIN $sensor_light_load AS typed USING (reading_id)
LEFT JOIN $sensor_clean AS kept
       ON kept.sensor_location = typed.sensor_location AND kept.created_at = typed.created_at
WHERE raw.reading_id IS DISTINCT FROM kept.reading_id
