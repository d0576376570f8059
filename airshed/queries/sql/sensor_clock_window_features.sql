SELECT sensor_location, created_at, aqi,
       count(aqi) OVER (series RANGE INTERVAL '02:59:59.999999' PRECEDING) AS n_values_3h,
       avg(aqi) OVER (series RANGE INTERVAL '02:59:59.999999' PRECEDING) AS aqi_mean_3h,
       avg(aqi) OVER (series RANGE INTERVAL '05:59:59.999999' PRECEDING) AS aqi_mean_6h,
       last_value(aqi) OVER (
           series RANGE BETWEEN INTERVAL '01:59:59.999999' PRECEDING AND INTERVAL 1 HOUR PRECEDING
       ) AS aqi_1h_ago,
       aqi - aqi_1h_ago AS aqi_change_1h
FROM $sensor_clean
WINDOW series AS (PARTITION BY sensor_location ORDER BY created_at)
