WITH hours AS $station_clean,
axis AS (SELECT site, unnest(range(24))::INT AS hour FROM (SELECT DISTINCT site FROM hours))
SELECT axis.site, axis.hour, count(measured_at) AS n_rows,
       CASE WHEN count(measured_at) = 0 THEN 0 ELSE avg(pm25) END AS pm25_mean
FROM axis LEFT JOIN hours ON hours.site = axis.site AND hour(measured_at) = axis.hour
GROUP BY axis.site, axis.hour
