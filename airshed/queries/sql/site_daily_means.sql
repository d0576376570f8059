SELECT site, created_at::DATE AS reading_date, count(*) AS n_rows, avg(aqi) AS aqi_mean,
       avg(pm25) AS pm25_mean, avg(temperature) AS temp_mean, avg(humidity) AS rh_mean
FROM $sensor_clean
GROUP BY site, reading_date
