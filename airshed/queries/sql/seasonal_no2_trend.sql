SELECT season, count(*) AS n_rows,
       CASE WHEN min(no2) < max(no2) THEN regr_slope(pm25, no2) END AS slope,
       CASE WHEN min(no2) < max(no2) THEN regr_intercept(pm25, no2) END AS intercept,
       CASE WHEN min(no2) < max(no2) AND min(pm25) < max(pm25) THEN regr_r2(pm25, no2) END AS r2
FROM $seasonal_hours
WHERE no2 IS NOT NULL AND pm25 < 100
GROUP BY season
