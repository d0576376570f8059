WITH numbers (section, subject, item, value) AS (
    SELECT 'sensor_summary', site, figure, value
    FROM $sensor_summary
    UNPIVOT INCLUDE NULLS (value FOR figure IN (total, aqi_mean, aqi_max, pm25_mean))
    UNION ALL
    SELECT 'sensor_stats', sensor_location, figure, value
    FROM $unrounded_sensor_stats
    UNPIVOT INCLUDE NULLS (value FOR figure IN (records, aqi_mean, aqi_max, pm25_mean))
    UNION ALL
    SELECT 'station_summary', site, figure, value
    FROM $station_summary
    UNPIVOT INCLUDE NULLS (value FOR figure IN (total, pm25_mean, pm25_max, pm25_std))
    UNION ALL
    SELECT 'monthly_pm25_profile', site, month || '/' || figure, value
    FROM $monthly_pm25_profile
    UNPIVOT INCLUDE NULLS (value FOR figure IN (pm25_mean, pm25_p75, pm25_max))
    UNION ALL
    SELECT 'sensor_hourly_profile', sensor_location, hour::TEXT, aqi_mean FROM $sensor_hourly_profile
    UNION ALL
    SELECT 'seasonal_hourly_profile', site, season || '/' || hour, pm25_mean
    FROM $seasonal_hourly_profile
    UNION ALL
    SELECT 'hour_month_heatmap', site, hour || '/' || label[2:]::INT, value
    FROM $hour_month_heatmap UNPIVOT (value FOR label IN (COLUMNS('m\d\d')))
    UNION ALL
    SELECT 'rain_effect', site, bin_no::TEXT, pm25_mean FROM $rain_effect
    UNION ALL
    SELECT 'pollutant_correlation_matrix', site, measure_a || '/' || measure_b, r
    FROM $pollutant_correlation_matrix
    UNION ALL
    SELECT 'monthly_exceedance', site, month::TEXT, pct_over FROM $monthly_exceedance
)
SELECT * FROM numbers
