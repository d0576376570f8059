WITH chosen AS (
    SELECT view_id, unnest(list_distinct(chosen_sensors)) AS sensor_location FROM dashboard_views
)
SELECT view_id, count(reading_id) AS total, avg(aqi) AS aqi_mean, max(aqi) AS aqi_max,
       avg(pm25) AS pm25_mean
FROM dashboard_views
LEFT JOIN chosen USING (view_id)
LEFT JOIN $sensor_clean USING (sensor_location)
GROUP BY view_id
