WITH days AS (SELECT *, round(rain_sum, 6) AS rain FROM $gold_incremental_refresh)
SELECT site, 1 + (rain > 0)::INT + (rain > 5)::INT + (rain > 20)::INT AS bin_no,
       ['0mm (seco)', '1–5mm (leve)', '5–20mm (mod.)', '≥20mm (forte)'][bin_no] AS bin_label,
       count(*) AS n_days, avg(pm25_mean) AS pm25_mean
FROM days
WHERE rain <= 10000
GROUP BY site, bin_no
