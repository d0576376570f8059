SELECT reading_id, nullif(site, '') AS site, nullif(sensor_location, '') AS sensor_location,
       created_at, aqi, pm25, nullif(aqi_category, '') AS aqi_category, temperature, humidity,
       wind_speed, season, aqi_roll6h, sensor_frozen, 'csv' AS loaded_format
FROM $silver_sensor_build
