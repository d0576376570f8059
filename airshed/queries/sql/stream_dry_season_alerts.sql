SELECT site, measured_at::DATE AS alert_date, count(*) AS n_hours, min(measured_at) AS first_at,
       max(measured_at) AS last_at, max(pm25) AS pm25_max
FROM $seasonal_hours
WHERE season = 'Seca' AND pm25 > 25
GROUP BY site, alert_date
