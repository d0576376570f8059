WITH measured AS (
    SELECT *, hour(instant) AS hour FROM $clean_series WHERE instant IS NOT NULL
), grid AS (
    SELECT site, unnest(range(24))::INT AS hour
    FROM measured
    GROUP BY site
    HAVING count(DISTINCT feed) = 2
)
SELECT site, hour, hour || 'h' AS hour_label,
       if(bool_or(feed = 'station'), avg(value) FILTER (feed = 'station'), 0) AS station_pm25,
       if(bool_or(feed = 'sensor'), avg(value) FILTER (feed = 'sensor'), 0) AS sensor_aqi
FROM grid LEFT JOIN measured USING (site, hour)
GROUP BY site, hour
