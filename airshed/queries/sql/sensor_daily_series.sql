WITH days AS (
    SELECT sensor_location, created_at::DATE AS day, avg(aqi) AS aqi_mean
    FROM $sensor_clean
    GROUP BY sensor_location, day
)
SELECT sensor_location, count(*)::INT AS n_days, list(day ORDER BY day) AS dates,
       list(aqi_mean ORDER BY day) AS aqi_means
FROM days
GROUP BY sensor_location
