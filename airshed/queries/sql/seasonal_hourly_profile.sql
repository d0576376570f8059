WITH measured AS (
    SELECT * FROM $seasonal_hours
), grid AS (
    SELECT site, season, unnest(range(24))::INT AS hour FROM measured GROUP BY site, season
)
SELECT site, season, hour, count(sheet_row_id) AS n_rows, if(n_rows = 0, 0, avg(pm25)) AS pm25_mean
FROM grid LEFT JOIN measured USING (site, season, hour)
GROUP BY site, season, hour
