SELECT * REPLACE (
    CASE WHEN aqi BETWEEN 0 AND 500 THEN aqi END AS aqi,
    CASE WHEN pm25 BETWEEN 0 AND 500 THEN pm25 END AS pm25,
    CASE WHEN temperature BETWEEN -10 AND 60 THEN temperature END AS temperature,
    CASE WHEN humidity BETWEEN 0 AND 100 THEN humidity END AS humidity,
    CASE WHEN wind_speed BETWEEN 0 AND 200 THEN wind_speed END AS wind_speed
)
FROM $sensor_light_load
WHERE created_at IS NOT NULL
  AND sensor_location IS NOT NULL
  AND aqi_category IS DISTINCT FROM 'não encontrado'
