SELECT site, month,
       string_split('Jan Fev Mar Abr Mai Jun Jul Ago Set Out Nov Dez', ' ')[month] AS month_label,
       count(pm25) AS n_values, avg(pm25) AS pm25_mean, median(pm25) AS pm25_median,
       quantile_cont(pm25, 0.75) AS pm25_p75, max(pm25) AS pm25_max
FROM $seasonal_hours
GROUP BY site, month
