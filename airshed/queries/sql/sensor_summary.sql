SELECT site, count(*) AS total, avg(aqi) AS aqi_mean, max(aqi) AS aqi_max, median(aqi) AS aqi_p50,
       avg(pm25) AS pm25_mean, avg(temperature) AS temp_mean, avg(humidity) AS rh_mean,
       list_sort(list(DISTINCT sensor_location)) AS sensors
FROM $sensor_clean
GROUP BY site
