WITH judged AS (
    SELECT site, month, pm25 > 12 AS filter_helmet, pm25 > 25 AS n95_mask, temp < 18 AS lined_jacket,
           temp > 30 AS vented_jacket, temp > 30 AND rh < 40 AS extra_water, rain > 2 AS rain_cover,
           wind_speed * 3.6 > 30 OR pm25 > 25 AS closed_visor, temp < 15 AS warm_gloves,
           pm25 IS NULL AS personal_monitor
    FROM $seasonal_hours
)
SELECT site, month, gear, count(*) AS n_rows, count(*) FILTER (needed) AS n_needed,
       100 * n_needed / n_rows AS pct_needed
FROM judged UNPIVOT INCLUDE NULLS (needed FOR gear IN (COLUMNS('_')))
GROUP BY site, month, gear
