WITH swing AS (
    SELECT site, first(month ORDER BY round(pm25_mean, 9), month) AS best_month,
           first(month ORDER BY round(pm25_mean, 9) DESC, month) AS worst_month,
           max(pm25_mean) / nullif(min(pm25_mean), 0) AS seasonal_ratio
    FROM $monthly_pm25_profile
    WHERE pm25_mean IS NOT NULL
    GROUP BY site
), washout AS (
    SELECT site, avg(pm25_mean) FILTER (round(rain_sum, 6) > 5)
                 / nullif(avg(pm25_mean) FILTER (round(rain_sum, 6) = 0), 0) AS wet_dry_ratio
    FROM $gold_incremental_refresh
    GROUP BY site
), evenings AS (
    SELECT site, 100 * count(*) FILTER (pm25 > 15) / count(*) AS evening_pct_over
    FROM $seasonal_hours
    WHERE season = 'Seca' AND hour BETWEEN 19 AND 21
    GROUP BY site
)
SELECT * FROM swing JOIN washout USING (site) LEFT JOIN evenings USING (site)
