-- The rows of both stations with the frozen flag, while repeated hours are still present.
SELECT *,
       (pm25 IS NOT NULL AND list(pm25) OVER last_six
            IS NOT DISTINCT FROM [pm25, pm25, pm25, pm25, pm25, pm25])::INT AS sensor_frozen
FROM $sheet_wide_to_long
WINDOW last_six AS (PARTITION BY site, station ORDER BY measured_at, sheet_row_id ROWS 5 PRECEDING)
