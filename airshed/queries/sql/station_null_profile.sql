SELECT site, measure, count(*) AS n_rows, count(*) - count(value) AS n_null,
       100 * n_null / n_rows AS pct_null
FROM $station_pair_build UNPIVOT INCLUDE NULLS (value FOR measure IN (pm25, temp, rh, rain, no2, co))
GROUP BY site, measure
