-- Adding 0 * value keeps a null, which greatest and least would skip.
SELECT sheet_row_id, site, measured_at,
       CASE WHEN month(measured_at) <= 6 THEN 'Chuva'
            WHEN month(measured_at) <= 10 THEN 'Seca' ELSE 'Transição' END AS season,
       a_pm25_value AS pm25,
       a_pm10_value AS pm10,
       least(greatest(a_no2_value, 0), 300) + 0 * a_no2_value AS no2,
       least(greatest(a_co_value, 0), 20) + 0 * a_co_value AS co,
       least(greatest(a_o3_value, 0), 500) + 0 * a_o3_value AS o3,
       least(greatest(a_so2_value, 0), 500) + 0 * a_so2_value AS so2,
       greatest(a_rain_value, 0) + 0 * a_rain_value AS rain
FROM $typed_sheets
WHERE measured_at IS NOT NULL AND a_pm25_status = 'Ok' AND a_pm25_value >= 0 AND a_pm25_value < 500
