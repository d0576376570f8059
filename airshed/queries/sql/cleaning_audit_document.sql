WITH steps AS (
    SELECT 'sensor_cleaning_report' AS section, 1 AS series_per_row, * FROM $sensor_cleaning_report
    UNION ALL
    SELECT 'station_cleaning_report', 2, * FROM $station_cleaning_report
)
SELECT section, 'all' AS subject,
       step || '/' || unnest(['rows_before', 'rows_after', 'removed', 'pct_removed', 'affected']) AS item,
       unnest([rows_before, rows_after, removed, pct_removed, affected]::DOUBLE[]) AS value
FROM steps
UNION ALL
SELECT section, 'all', 'total_removed', sum(removed) FROM steps GROUP BY section
UNION ALL
SELECT section, 'all', 'pct_kept',
       100 * arg_max(rows_after, step_no) / nullif(arg_min(rows_before * series_per_row, step_no), 0)
FROM steps GROUP BY section
UNION ALL
SELECT 'station_clip_report', site, station || '/' || measure || '/n_clipped', n_clipped
FROM $station_clip_report
UNION ALL
SELECT 'station_null_profile', site, measure || '/pct_null', pct_null FROM $station_null_profile
