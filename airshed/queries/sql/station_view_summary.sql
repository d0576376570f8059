WITH chosen AS (
    SELECT view_id, site,
           unnest(if(len(chosen_months) > 0, list_distinct(chosen_months), range(1, 13))) AS month
    FROM dashboard_views
), selected AS (
    SELECT view_id, pm25
    FROM chosen JOIN $station_light_load AS light
      ON light.site = chosen.site AND month(light.measured_at) = chosen.month
)
SELECT view_id, count(pm25) AS total, avg(pm25) AS pm25_mean, max(pm25) AS pm25_max,
       median(pm25) AS pm25_p50, stddev_samp(pm25) AS pm25_std
FROM dashboard_views LEFT JOIN selected USING (view_id)
GROUP BY view_id
