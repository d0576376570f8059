WITH timed AS (
    SELECT typed.* REPLACE (if(isnan(raw.aqi), NULL, raw.aqi) AS aqi,
                            if(isnan(raw.pm25), NULL, raw.pm25) AS pm25)
    FROM $sensor_light_load AS typed JOIN sensor_readings AS raw USING (reading_id)
    WHERE typed.created_at IS NOT NULL
), counts AS (
    SELECT (SELECT count(*) FROM sensor_readings) AS n_raw,
           (SELECT count(*) FROM timed) AS n_timed,
           count(*) AS n_found,
           count(*) FILTER (aqi NOT BETWEEN 0 AND 500) AS bad_aqi,
           count(*) FILTER (pm25 NOT BETWEEN 0 AND 500) AS bad_pm25,
           count(*) FILTER (temperature NOT BETWEEN -10 AND 60) AS bad_temperature,
           count(*) FILTER (humidity NOT BETWEEN 0 AND 100) AS bad_humidity,
           count(*) FILTER (wind_speed NOT BETWEEN 0 AND 200) AS bad_wind_speed,
           count(DISTINCT (sensor_location, created_at)) AS n_unique,
           (SELECT count(*) FROM $silver_sensor_build WHERE sensor_frozen = 1) AS n_frozen,
           (SELECT count(*) FROM $sensor_clean) AS n_clean
    FROM timed
    WHERE aqi_category IS DISTINCT FROM 'não encontrado'
), steps (step_no, step, rows_before, rows_after, affected) AS (
    SELECT 1, 'bad_time', n_raw, n_timed, n_raw - n_timed FROM counts UNION ALL
    SELECT 2, 'not_found', n_timed, n_found, n_timed - n_found FROM counts UNION ALL
    SELECT 3, 'range_aqi', n_found, n_found, bad_aqi FROM counts UNION ALL
    SELECT 4, 'range_pm25', n_found, n_found, bad_pm25 FROM counts UNION ALL
    SELECT 5, 'range_temperature', n_found, n_found, bad_temperature FROM counts UNION ALL
    SELECT 6, 'range_humidity', n_found, n_found, bad_humidity FROM counts UNION ALL
    SELECT 7, 'range_wind_speed', n_found, n_found, bad_wind_speed FROM counts UNION ALL
    SELECT 8, 'duplicate', n_found, n_unique, n_found - n_unique FROM counts UNION ALL
    SELECT 9, 'frozen', n_unique, n_unique, n_frozen FROM counts UNION ALL
    SELECT 10, 'no_sensor', n_unique, n_clean, n_unique - n_clean FROM counts
)
SELECT step_no, step, rows_before, rows_after, rows_before - rows_after AS removed,
       coalesce(round_even(100 * removed / nullif(rows_before, 0), 2), 0) AS pct_removed, affected
FROM steps
