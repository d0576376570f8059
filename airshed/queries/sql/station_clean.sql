-- Adding 0 * value keeps a null, which greatest and least would skip.
SELECT sheet_row_id, site, measured_at,
       least(greatest(a_pm25_value, 0), 500) + 0 * a_pm25_value AS pm25,
       least(greatest(a_pm10_value, 0), 600) + 0 * a_pm10_value AS pm10,
       least(greatest(a_temp_value, 5), 45) + 0 * a_temp_value AS temp,
       least(greatest(a_rh_value, 0), 100) + 0 * a_rh_value AS rh,
       least(greatest(a_rain_value, 0), 150) + 0 * a_rain_value AS rain,
       least(greatest(a_no2_value, 0), 300) + 0 * a_no2_value AS no2,
       least(greatest(a_co_value, 0), 20) + 0 * a_co_value AS co,
       least(greatest(a_o3_value, 0), 500) + 0 * a_o3_value AS o3,
       least(greatest(a_so2_value, 0), 1000) + 0 * a_so2_value AS so2,
       least(greatest(a_wind_speed_value, 0), 30) + 0 * a_wind_speed_value AS wind_speed,
       a_wind_dir_value AS wind_dir
FROM $typed_sheets
WHERE measured_at IS NOT NULL AND a_pm25_status = 'Ok'
QUALIFY sheet_row_id = min(sheet_row_id) OVER (PARTITION BY site, measured_at)
