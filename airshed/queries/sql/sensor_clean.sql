SELECT *
FROM $stream_sensor_clean
QUALIFY reading_id = min(reading_id) OVER (PARTITION BY sensor_location, created_at)
