WITH charted AS (
    SELECT season, pm25 FROM $seasonal_hours WHERE pm25 < 100
), ranges AS (
    SELECT season, min(pm25) - if(min(pm25) = max(pm25), 0.5, 0) AS low,
           max(pm25) + if(min(pm25) = max(pm25), 0.5, 0) AS high, unnest(range(1, 31))::INT AS bin_no
    FROM charted
    GROUP BY season
), bins AS (
    SELECT season, bin_no, low + (high - low) * (bin_no - 1) / 30 AS bin_low,
           low + (high - low) * bin_no / 30 AS bin_high
    FROM ranges
)
SELECT bins.*,
       count(*) FILTER (pm25 + 1e-9 > bin_low AND (pm25 + 1e-9 <= bin_high OR bin_no = 30)) AS n_rows
FROM bins JOIN charted USING (season)
GROUP BY ALL
