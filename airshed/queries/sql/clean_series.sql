-- The main value of every clean row of both feeds.
SELECT 'sensor' AS feed, sensor_location AS subject, site, created_at AS instant, aqi AS value
FROM $sensor_clean
UNION ALL
SELECT 'station', site, site, measured_at, pm25
FROM $station_clean
