WITH readings AS (
    SELECT *, hour(created_at) AS hour FROM $sensor_clean
), grid AS (
    SELECT sensor_location, unnest(range(24))::INT AS hour FROM readings GROUP BY sensor_location
)
SELECT sensor_location, hour, count(reading_id) AS n_rows, if(n_rows = 0, 0, avg(aqi)) AS aqi_mean
FROM grid LEFT JOIN readings USING (sensor_location, hour)
GROUP BY sensor_location, hour
