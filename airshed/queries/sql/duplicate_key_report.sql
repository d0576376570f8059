WITH both_feeds AS (
    SELECT 'sensor' AS feed, sensor_location AS subject, created_at AS instant, pm25
    FROM $sensor_light_load
    WHERE created_at IS NOT NULL AND sensor_location IS NOT NULL
    UNION ALL
    SELECT 'station', site, measured_at, pm25 FROM $station_light_load
), keyed AS (
    SELECT feed, subject, count(*) AS copies, count(DISTINCT [pm25]) AS versions
    FROM both_feeds
    GROUP BY feed, subject, instant
)
SELECT feed, subject, sum(copies)::BIGINT AS n_rows, count(*) AS n_keys,
       n_rows - n_keys AS n_duplicates, count(*) FILTER (versions > 1) AS n_conflicts
FROM keyed
GROUP BY feed, subject
