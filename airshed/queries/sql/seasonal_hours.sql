-- The clean hours with the parts of their time by which years are pooled.
SELECT *, hour(measured_at)::INT AS hour, month(measured_at)::INT AS month,
       CASE WHEN month(measured_at) <= 6 THEN 'Chuva'
            WHEN month(measured_at) <= 10 THEN 'Seca' ELSE 'Transição' END AS season
FROM $station_clean
