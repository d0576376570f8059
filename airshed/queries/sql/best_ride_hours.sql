WITH scored AS (
    SELECT site, season, hour, count(*) AS n_rows, avg(score) AS mean_score
    FROM $hourly_outing_index JOIN $seasonal_hours USING (site, measured_at)
    GROUP BY site, season, hour
)
SELECT site, season,
       row_number() OVER (PARTITION BY site, season ORDER BY round(mean_score, 9) DESC, hour)::INT
           AS rank_no,
       hour, n_rows, mean_score
FROM scored
QUALIFY rank_no <= 3
