SELECT sensor_location, created_at, reading_id, aqi, pm25 FROM $sensor_clean
