WITH accepted AS (
    SELECT *
    FROM $stream_sensor_clean
    QUALIFY created_at > coalesce(max(created_at) OVER (
        PARTITION BY sensor_location ORDER BY reading_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '-infinity')
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_location ORDER BY reading_id)
              - row_number() OVER (PARTITION BY sensor_location, aqi ORDER BY reading_id) AS island
    FROM accepted
)
SELECT sensor_location, created_at AS alert_at, min(created_at) OVER run AS started_at, reading_id, aqi
FROM islands
WHERE aqi IS NOT NULL
WINDOW run AS (PARTITION BY sensor_location, aqi, island ORDER BY reading_id)
QUALIFY row_number() OVER run = 6
