WITH bare AS (
    SELECT *,
           replace(temperature, '°C', '') AS bare_temperature,
           replace(humidity, '%', '') AS bare_humidity,
           replace(wind_speed, 'km/h', '') AS bare_wind_speed
    FROM sensor_readings
)
SELECT reading_id, site, sensor_location,
       CASE WHEN regexp_full_match(
                     created_at, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                 AND created_at >= '0001'
            THEN try_cast(created_at AS TIMESTAMP) END AS created_at,
       CASE WHEN isfinite(aqi) THEN aqi END AS aqi,
       CASE WHEN isfinite(pm25) THEN pm25 END AS pm25,
       aqi_category,
       CASE WHEN regexp_full_match(
                     COLUMNS('bare_(.*)'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(COLUMNS('bare_(.*)') AS DOUBLE))
            THEN try_cast(COLUMNS('bare_(.*)') AS DOUBLE) END AS "\1"
FROM bare
