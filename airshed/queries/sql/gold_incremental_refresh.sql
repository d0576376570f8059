SELECT site, measured_at::DATE AS reading_date, count(*) AS n_rows,
       count(*) FILTER (pm25 > 15) AS n_over, avg(pm25) AS pm25_mean, max(pm25) AS pm25_max,
       coalesce(sum(rain), 0) AS rain_sum
FROM $station_clean
GROUP BY site, reading_date
