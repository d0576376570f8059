WITH stacked AS (
    SELECT sheet_row_id, site, unnest(if(a_pm25_status = 'Ok', ['a', 'b'], ['b'])) AS station,
           measured_at
    FROM $typed_sheets
    WHERE measured_at IS NOT NULL
), clipped AS (
    SELECT stacked.*, measure, least(greatest(value, low), high) AS value
    FROM stacked LEFT JOIN $sheet_values USING (sheet_row_id, station)
)
SELECT *
FROM clipped PIVOT (
    max(value) FOR measure IN ('pm25', 'pm10', 'pts', 'wind_dir', 'wind_speed', 'temp', 'rh',
                               'press', 'rad', 'rain', 'so2', 'no', 'no2', 'nox', 'o3', 'co')
)
