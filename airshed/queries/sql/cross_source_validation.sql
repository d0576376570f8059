WITH cycles AS (
    SELECT feed, site, hour(instant)::INT AS hour, round(avg(value), 9) AS level,
           sum(value) AS total, count(*) AS n
    FROM $clean_series
    WHERE value IS NOT NULL
    GROUP BY feed, site, hour
), sides AS (
    SELECT feed, site, first(hour ORDER BY level DESC, hour) AS peak,
           first(hour ORDER BY level, hour) AS low, round(sum(total) / sum(n), 2) AS mean
    FROM cycles
    GROUP BY feed, site
)
SELECT site, station.peak AS station_peak_hour, sensor.peak AS sensor_peak_hour,
       station.low AS station_low_hour, sensor.low AS sensor_low_hour,
       abs(station.peak - sensor.peak) <= 3 AS peak_concordant,
       abs(station.low - sensor.low) <= 3 AS low_concordant,
       station.mean AS station_pm25_mean, sensor.mean AS sensor_aqi_mean
FROM sides AS station JOIN sides AS sensor USING (site)
WHERE station.feed = 'station' AND sensor.feed = 'sensor'
