SELECT site, count(*) AS total, avg(pm25) AS pm25_mean, max(pm25) AS pm25_max,
       median(pm25) AS pm25_p50, stddev_samp(pm25) AS pm25_std
FROM $station_clean
GROUP BY site
