SELECT site, station, measure, count(*) AS n_values,
       count(*) FILTER (value < low) AS n_below,
       count(*) FILTER (value > high) AS n_above,
       n_below + n_above AS n_clipped
FROM $sheet_values
GROUP BY site, station, measure
HAVING n_clipped > 0
