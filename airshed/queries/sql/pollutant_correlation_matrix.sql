WITH long AS (
    SELECT sheet_row_id, site, measure, value
    FROM $station_clean UNPIVOT INCLUDE NULLS (value FOR measure IN (pm25, no2, co, o3, rain))
)
SELECT a.site, a.measure AS measure_a, b.measure AS measure_b, count(a.value + b.value) AS n_pairs,
       CASE WHEN count(DISTINCT a.value + 0 * b.value) > 1
             AND count(DISTINCT b.value + 0 * a.value) > 1 THEN corr(a.value, b.value) END AS r
FROM long AS a JOIN long AS b USING (sheet_row_id)
GROUP BY a.site, a.measure, b.measure
