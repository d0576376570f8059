WITH pair AS (
    SELECT station, measured_at, pm25 FROM $station_pair_build
), readings AS (
    SELECT created_at, aqi FROM $sensor_clean
), cycles AS (
    SELECT 'station' AS feed, hour(measured_at)::INT AS hour, round(avg(pm25), 9) AS level
    FROM pair WHERE station = 'a' GROUP BY ALL
    UNION ALL
    SELECT 'sensor', hour(created_at)::INT, round(avg(aqi), 9) FROM readings GROUP BY ALL
), extremes AS (
    SELECT first(hour ORDER BY level DESC, hour) FILTER (feed = 'station') AS station_peak_hour,
           first(hour ORDER BY level DESC, hour) FILTER (feed = 'sensor') AS sensor_peak_hour,
           first(hour ORDER BY level, hour) FILTER (feed = 'station') AS station_low_hour,
           first(hour ORDER BY level, hour) FILTER (feed = 'sensor') AS sensor_low_hour
    FROM cycles
    WHERE level IS NOT NULL
)
SELECT (SELECT count(*) FROM sensor_readings) AS sensor_raw,
       (SELECT count(*) FROM readings) AS sensor_rows,
       (SELECT count(*) FROM station_sheets) AS sheet_raw,
       (SELECT count(*) FROM pair) AS station_rows,
       *,
       abs(station_peak_hour - sensor_peak_hour) <= 3 AS peak_concordant,
       abs(station_low_hour - sensor_low_hour) <= 3 AS low_concordant,
       (SELECT round_even(avg(pm25), 2) FROM pair WHERE station = 'a') AS station_pm25_mean,
       (SELECT round_even(avg(aqi), 2) FROM readings) AS sensor_aqi_mean
FROM extremes
