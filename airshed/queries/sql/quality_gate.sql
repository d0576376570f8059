WITH observations AS (
    SELECT 'station' AS feed, [
        avg((pm25 IS NOT NULL)::INT), avg((pm25 BETWEEN 0 AND 500)::INT),
        avg((temp BETWEEN 5 AND 45)::INT), avg((rh BETWEEN 0 AND 100)::INT),
        avg((no2 BETWEEN 0 AND 300)::INT), avg((co BETWEEN 0 AND 20)::INT),
        count(*) - count(DISTINCT (site, measured_at)), avg(sensor_frozen), avg(pm25), count(*)
    ] AS figures
    FROM $silver_station_build
    UNION ALL
    SELECT 'sensor', [
        avg((aqi IS NOT NULL)::INT), avg((aqi BETWEEN 0 AND 500)::INT),
        avg((pm25 BETWEEN 0 AND 500)::INT),
        count(*) - count(DISTINCT (sensor_location, created_at)), avg(sensor_frozen), count(*)
    ]
    FROM $silver_sensor_build
), rules (feed, rule_no, low, high, failure) AS (
    VALUES ('station', 1, 0.9, 1, 'critical'), ('station', 2, 0.99, 1, 'critical'),
           ('station', 3, 0.99, 1, 'warning'), ('station', 4, 0.99, 1, 'warning'),
           ('station', 5, 0.99, 1, 'warning'), ('station', 6, 0.99, 1, 'warning'),
           ('station', 7, 0, 0, 'critical'), ('station', 8, 0, 0.4, 'warning'),
           ('station', 9, 0, 100, 'critical'), ('station', 10, 1000, NULL, 'critical'),
           ('sensor', 1, 0.9, 1, 'critical'), ('sensor', 2, 0.99, 1, 'critical'),
           ('sensor', 3, 0.99, 1, 'critical'), ('sensor', 4, 0, 0, 'critical'),
           ('sensor', 5, 0, 0.9, 'warning'), ('sensor', 6, 5000, NULL, 'critical')
)
SELECT feed, rule_no, figures[rule_no] AS observed,
       coalesce(observed BETWEEN low AND coalesce(high, observed), false) AS passed,
       if(passed, 'ok', failure) AS severity
FROM rules JOIN observations USING (feed)
