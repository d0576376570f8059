SELECT sensor_location, count(aqi) AS records, avg(aqi) AS aqi_mean, max(aqi) AS aqi_max,
       stddev_samp(aqi) AS aqi_std, avg(pm25) AS pm25_mean, avg(temperature) AS temp_mean,
       avg(humidity) AS rh_mean
FROM $sensor_clean
GROUP BY sensor_location
