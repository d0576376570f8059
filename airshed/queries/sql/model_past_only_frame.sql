WITH hours AS (
    SELECT *, avg(pm25) OVER (PARTITION BY site ORDER BY measured_at
                              ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS recent
    FROM $station_clean
)
SELECT site, measured_at, hour_sin, hour_cos, month_sin, month_cos, is_dry_season AS is_dry,
       coalesce(lag(pm25, 1) OVER series, recent) AS pm25_lag1,
       coalesce(lag(pm25, 3) OVER series, recent) AS pm25_lag3,
       coalesce(avg(pm25) OVER (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), recent)
           AS pm25_roll3,
       sum(rain) OVER (series ROWS 5 PRECEDING) AS rain_acc6,
       no2, co, pm25
FROM hours JOIN $calendar ON instant = measured_at
WINDOW series AS (PARTITION BY site ORDER BY measured_at)
QUALIFY pm25_lag1 + pm25_lag3 + pm25_roll3 + rain_acc6 + no2 + co + pm25 IS NOT NULL
