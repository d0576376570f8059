WITH measured AS (
    SELECT * FROM $seasonal_hours
), grid AS (
    SELECT site, unnest(range(1, 13))::INT AS month FROM measured GROUP BY site
)
SELECT site, month, count(sheet_row_id) AS n_rows, count(*) FILTER (pm25 > 15) AS n_over,
       if(n_rows = 0, 0, 100 * n_over / n_rows) AS pct_over
FROM grid LEFT JOIN measured USING (site, month)
GROUP BY site, month
