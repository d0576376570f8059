SELECT site, measured_at, hour_sin, hour_cos, month_sin, month_cos, is_dry_season AS is_dry,
       coalesce(lag(pm25, 1) OVER series, avg(pm25) OVER (PARTITION BY site)) AS pm25_lag1,
       coalesce(lag(pm25, 3) OVER series, avg(pm25) OVER (PARTITION BY site)) AS pm25_lag3,
       avg(pm25) OVER (series ROWS 2 PRECEDING) AS pm25_roll3,
       sum(rain) OVER (series ROWS 5 PRECEDING) AS rain_acc6,
       no2, co, pm25
FROM $station_clean JOIN $calendar ON instant = measured_at
WINDOW series AS (PARTITION BY site ORDER BY measured_at)
QUALIFY pm25_lag1 + pm25_lag3 + pm25_roll3 + rain_acc6 + no2 + co + pm25 IS NOT NULL
