WITH measured AS (
    SELECT site, hour, printf('m%02d', month) AS label, pm25 FROM $seasonal_hours
), grid AS (
    SELECT site, unnest(range(24))::INT AS hour FROM measured GROUP BY site
)
SELECT site, hour, coalesce(COLUMNS('m\d\d'), 0) AS "\0"
FROM (SELECT * FROM grid LEFT JOIN measured USING (site, hour)) PIVOT (
    avg(pm25) FOR label IN ('m01', 'm02', 'm03', 'm04', 'm05', 'm06',
                            'm07', 'm08', 'm09', 'm10', 'm11', 'm12')
)
