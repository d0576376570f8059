WITH sensors AS (
    SELECT site, sensor_location, date_trunc('hour', created_at) AS clock_hour, avg(pm25) AS sensor
    FROM $sensor_clean WHERE pm25 IS NOT NULL GROUP BY ALL
), stations AS (
    SELECT site, date_trunc('hour', measured_at) AS clock_hour, avg(pm25) AS station
    FROM $station_clean WHERE pm25 IS NOT NULL GROUP BY ALL
)
SELECT site, sensor_location, count(*) AS n_hours, avg(sensor) AS sensor_mean,
       avg(station) AS station_mean, avg(abs(sensor - station)) AS mean_abs_diff,
       CASE WHEN count(*) >= 3 AND max(sensor) - min(sensor) >= 1e-9
             AND max(station) - min(station) >= 1e-9 THEN corr(sensor, station) END AS r
FROM sensors JOIN stations USING (site, clock_hour)
GROUP BY site, sensor_location
