WITH levels AS (
    SELECT site, sensor_location, avg(aqi) AS level
    FROM $sensor_clean
    WHERE aqi IS NOT NULL
    GROUP BY site, sensor_location
)
SELECT site, count(*) AS n_sensors,
       first(sensor_location ORDER BY round(level, 9), sensor_location) AS best_sensor,
       first(sensor_location ORDER BY round(level, 9) DESC, sensor_location) AS worst_sensor,
       min(level) AS best_aqi, max(level) AS worst_aqi,
       100 * (worst_aqi - best_aqi) / nullif(best_aqi, 0) AS pct_worse
FROM levels
GROUP BY site
