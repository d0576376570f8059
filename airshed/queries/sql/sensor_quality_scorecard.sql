SELECT sensor_location, date_trunc('month', created_at)::DATE AS month_start, count(*) AS n_rows,
       count(aqi) / count(*) AS aqi_filled_share,
       count(*) FILTER (sensor_frozen = 1) / count(*) AS frozen_share,
       CASE WHEN aqi_filled_share < 0.9 THEN 'critical'
            WHEN frozen_share > 0.9 THEN 'warning' ELSE 'ok' END AS severity
FROM $silver_sensor_build
GROUP BY sensor_location, month_start
