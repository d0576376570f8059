SELECT sensor_location, created_at, reading_id, site, aqi, pm25, aqi_roll3h, aqi_roll6h, aqi_lag1h,
       aqi_lag3h, aqi_delta1h, sensor_frozen
FROM $silver_sensor_build
