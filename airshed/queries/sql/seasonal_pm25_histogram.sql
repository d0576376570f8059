WITH charted AS (
    SELECT season, pm25 FROM $seasonal_hours WHERE pm25 < 100
), bins AS (
    SELECT season, unnest(range(1, 41))::INT AS bin_no FROM charted GROUP BY season
)
SELECT bins.season, bin_no, round_even((2.5 * bin_no - 1.25)::DOUBLE, 1) AS bin_centre,
       count(pm25) AS n_rows
FROM bins
LEFT JOIN charted ON charted.season = bins.season AND pm25 >= 2.5 * (bin_no - 1) AND pm25 < 2.5 * bin_no
GROUP BY bins.season, bin_no
