WITH fitted AS (
    SELECT site, count(temp_mean + aqi_mean) AS n_days,
           max(temp_mean + 0 * aqi_mean) - min(temp_mean + 0 * aqi_mean) >= 1e-9 AS temp_varies,
           max(aqi_mean + 0 * temp_mean) - min(aqi_mean + 0 * temp_mean) >= 1e-9 AS aqi_varies,
           corr(aqi_mean, temp_mean) AS r, regr_slope(aqi_mean, temp_mean) AS slope,
           regr_intercept(aqi_mean, temp_mean) AS intercept
    FROM $site_daily_means
    GROUP BY site
)
SELECT site, n_days, CASE WHEN temp_varies AND aqi_varies THEN r END AS r,
       CASE WHEN temp_varies THEN if(aqi_varies, slope, 0) END AS slope,
       CASE WHEN temp_varies THEN intercept END AS intercept
FROM fitted
