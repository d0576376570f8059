WITH long AS (
    SELECT measure, value
    FROM $station_clean UNPIVOT (value FOR measure IN (pm25, no2, co, o3, so2, rain))
)
SELECT measure, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS minimum, quantile_cont(value, 0.25) AS p25, median(value) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS maximum
FROM (SELECT unnest(['pm25', 'no2', 'co', 'o3', 'so2', 'rain']) AS measure)
LEFT JOIN long USING (measure)
GROUP BY measure
