SELECT * EXCLUDE (instant),
       round(avg(pm25) OVER (series ROWS 2 PRECEDING), 3) AS pm25_roll3h,
       round(avg(pm25) OVER (series ROWS 5 PRECEDING), 3) AS pm25_roll6h,
       round(avg(pm25) OVER (series ROWS 23 PRECEDING), 3) AS pm25_roll24h,
       lag(pm25, 1) OVER series AS pm25_lag1h,
       lag(pm25, 3) OVER series AS pm25_lag3h,
       round(pm25 - lag(pm25) OVER series, 3) AS pm25_delta1h,
       sum(rain) OVER (series ROWS 5 PRECEDING) AS rain_acc6h,
       (pm25 IS NOT NULL AND list(pm25) OVER (series ROWS 5 PRECEDING)
            IS NOT DISTINCT FROM [pm25, pm25, pm25, pm25, pm25, pm25])::INT AS sensor_frozen
FROM $station_clean JOIN $calendar ON instant = measured_at
WINDOW series AS (PARTITION BY site ORDER BY measured_at)
