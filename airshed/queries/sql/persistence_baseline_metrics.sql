SELECT site, count(*) AS n_rows, avg(abs(pm25 - pm25_lag1)) AS mae,
       CASE WHEN count(DISTINCT pm25) > 1
            THEN 1 - sum((pm25 - pm25_lag1) ** 2) / regr_sxx(pm25, pm25) END AS r2
FROM $model_feature_frame
GROUP BY site
