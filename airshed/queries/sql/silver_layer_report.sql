WITH counts (feed, n_raw, n_clean) AS (
    SELECT 'sensor', (SELECT count(*) FROM sensor_readings), count(*) FROM $sensor_clean
    UNION ALL
    SELECT 'station', (SELECT count(*) FROM station_sheets), count(*) FROM $station_clean
)
SELECT *, round_even(100 * n_clean / nullif(n_raw, 0), 1) AS pct_kept FROM counts
