SELECT * EXCLUDE (instant),
       round(avg(aqi) OVER (series ROWS 2 PRECEDING), 3) AS aqi_roll3h,
       round(avg(aqi) OVER (series ROWS 5 PRECEDING), 3) AS aqi_roll6h,
       lag(aqi, 1) OVER series AS aqi_lag1h,
       lag(aqi, 3) OVER series AS aqi_lag3h,
       round(aqi - lag(aqi) OVER series, 3) AS aqi_delta1h,
       (aqi IS NOT NULL AND list(aqi) OVER (series ROWS 5 PRECEDING)
            IS NOT DISTINCT FROM [aqi, aqi, aqi, aqi, aqi, aqi])::INT AS sensor_frozen
FROM $sensor_clean JOIN $calendar ON instant = created_at
WINDOW series AS (PARTITION BY sensor_location ORDER BY created_at)
