SELECT feed, landed_at::DATE AS partition_date, count(*) AS n_rows, count(DISTINCT site) AS n_sites,
       max(landed_at) AS last_landed_at
FROM (
    SELECT 'sensor' AS feed, site, landed_at FROM sensor_readings
    UNION ALL
    SELECT 'station', site, landed_at FROM station_sheets
)
GROUP BY feed, partition_date
