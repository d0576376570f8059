SELECT sensor_location, date_trunc('hour', created_at) AS hour_start, count(*) AS n_rows,
       avg(aqi) AS aqi_mean, avg(pm25) AS pm25_mean
FROM $sensor_clean
GROUP BY sensor_location, hour_start
