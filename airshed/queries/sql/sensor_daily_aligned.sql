WITH days AS (
    SELECT site, sensor_location, created_at::DATE AS reading_date, avg(aqi) AS aqi_mean
    FROM $sensor_clean
    GROUP BY site, sensor_location, reading_date
)
SELECT site, reading_date, sensor_location, strftime(reading_date, '%m-%d') AS date_label, aqi_mean
FROM (SELECT DISTINCT site, reading_date FROM days)
JOIN (SELECT DISTINCT site, sensor_location FROM days) USING (site)
LEFT JOIN days USING (site, reading_date, sensor_location)
