-- Every usable number of both stations, before clipping, with the limits of its measure.
WITH cells AS (
    SELECT sheet_row_id, cell, text FROM station_sheets UNPIVOT (text FOR cell IN (COLUMNS('^[ab]_')))
), numbers AS (
    SELECT sheet_row_id, site, measured_at, a_pm25_status, cell[1] AS station,
           cell[3:-7] AS measure, value
    FROM $typed_sheets UNPIVOT (value FOR cell IN (COLUMNS('_value')))
), limits (measure, low, high) AS (
    VALUES ('pm25', 0, 500), ('pm10', 0, 600), ('pts', 0, 1000), ('wind_dir', NULL, NULL),
           ('wind_speed', 0, 30), ('temp', 5, 45), ('rh', 0, 100), ('press', 850, 950),
           ('rad', 0, 1500), ('rain', 0, 150), ('so2', 0, 1000), ('no', 0, 500), ('no2', 0, 300),
           ('nox', 0, 600), ('o3', 0, 500), ('co', 0, 20)
)
SELECT numbers.sheet_row_id, site, station, measure, value, low, high
FROM numbers
JOIN limits USING (measure)
LEFT JOIN cells AS status
       ON status.sheet_row_id = numbers.sheet_row_id
      AND status.cell = station || '_' || measure || '_status'
WHERE measured_at IS NOT NULL
  AND (station = 'b' OR a_pm25_status = 'Ok')
  AND coalesce(status.text, '') NOT IN ('InVld', 'Inv', 'INVÁLIDO')
