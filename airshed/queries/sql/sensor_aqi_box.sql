WITH readings AS (
    SELECT sensor_location, aqi FROM $sensor_clean
), boxes AS (
    SELECT sensor_location, count(aqi) AS n_values, min(aqi) AS aqi_min,
           quantile_cont(aqi, 0.25) AS q1, median(aqi) AS median, quantile_cont(aqi, 0.75) AS q3,
           max(aqi) AS aqi_max, avg(aqi) AS aqi_mean
    FROM readings
    GROUP BY sensor_location
), judged AS (
    SELECT *, aqi BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM boxes JOIN readings USING (sensor_location)
)
SELECT * EXCLUDE (aqi, inside), min(aqi) FILTER (inside) AS whisker_low,
       max(aqi) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM judged
GROUP BY ALL
