WITH cells AS (
    SELECT site, measured_at, epoch_us(measured_at) AS micros, unnest(range(6)) AS position,
           unnest(['pm25', 'temp', 'rh', 'rain', 'no2', 'co']) AS measure,
           unnest([pm25, temp, rh, rain, no2, co]) AS value
    FROM $station_clean
), neighbours AS (
    SELECT *, lag(value IGNORE NULLS) OVER series AS v0, lead(value IGNORE NULLS) OVER series AS v1,
           lag(if(value IS NULL, NULL, micros) IGNORE NULLS) OVER series AS t0,
           lead(if(value IS NULL, NULL, micros) IGNORE NULLS) OVER series AS t1
    FROM cells
    WINDOW series AS (PARTITION BY site, measure ORDER BY measured_at)
), hours AS (
    SELECT site, measured_at,
           list(coalesce(value, v0 + (v1 - v0) * (micros - t0) / (t1 - t0)) ORDER BY position) AS v,
           list(measure ORDER BY position) FILTER (value IS NULL AND v0 + v1 IS NOT NULL) AS filled
    FROM neighbours
    GROUP BY site, measured_at
)
SELECT site, measured_at, v[1] AS pm25, v[2] AS temp, v[3] AS rh, v[4] AS rain, v[5] AS no2,
       v[6] AS co, coalesce(filled, []) AS imputed
FROM hours
